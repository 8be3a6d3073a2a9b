import random

import pytest

from tablepulse.llm.licenses import NOTICES, Notice, NoticeScanner, find_notices
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, plain_words, random_words


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(rng, phrase, num_edits):
    for _ in range(num_edits):
        index = rng.randrange(len(phrase))
        phrase = (
            phrase[:index]
            + rng.choice(["", "x", "é", " "])
            + phrase[index + rng.randint(0, 1) :]
        )
    return phrase


def test_seed_based_fuzzy_search_matches_brute_force():
    rng = random.Random(1)
    scanner = NoticeScanner(NOTICES)
    for notice in NOTICES * 15:
        # Synthetic notices with deliberate typos.
        noisy_phrase = add_typos(rng, notice.phrase, rng.randint(0, 5))
        text = " ".join(
            [
                *random_words(rng, rng.randint(0, 2)),
                noisy_phrase,
                *random_words(rng, rng.randint(0, 1)),
            ]
        )
        words = plain_words(text)
        ngrams = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        matches = [
            match for match in scanner.scan(text)[1] if match[4] == notice.phrase
        ]
        assert [match[5] for match in matches] == [min_distance] * (
            min_distance <= notice.max_edits
        ), text
        for _, start, end, _, phrase, edits in matches:
            assert (
                edit_distance(" ".join(plain_words(text[start:end])), phrase) == edits
            )


def test_span_offsets_refer_to_original_text():
    text = (
        "😀 Été — see the MIT\n  License; or CC-BY-NC. Submit license? Apache  Licence!"
    )
    _, matches = NoticeScanner(NOTICES).scan(text)
    actual = [
        (word_index, text[start:end], label, edits)
        for word_index, start, end, label, _, edits in matches
    ]
    assert actual == [
        (5, "MIT\n  License", "mit", 0),
        (8, "CC-BY", "cc-by", 0),
        (8, "CC-BY-NC", "cc-by-nc", 0),
        (13, "Apache  Licence", "apache", 1),
    ]


def test_overlapping_exact_matches_are_all_reported():
    assert [
        match[0]
        for match in NoticeScanner([Notice("x", "La la", 1)]).scan("la la la la")[1]
    ] == [0, 1, 2]


def test_find_notices_returns_one_result_per_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "cc by cc by"),
        (3, "cc by cc by"),
        (None, "word " * 300_000 + "MIT license"),
    ]
    assert collect_sorted_rows(
        find_notices(documents(spark, rows)), "doc_id", "n_words", "notices.word"
    ) == [
        (1, 0, []),
        (2, 0, []),
        (3, 4, [0, 2]),
        (3, 4, [0, 2]),
        (None, 300_002, [300_000]),
    ]
    assert find_notices(documents(spark, [])).collect() == []


def test_rejects_phrase_too_short_for_max_edits():
    with pytest.raises(ValueError):
        NoticeScanner([Notice("x", "cc", 2)])
