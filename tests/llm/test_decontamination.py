import random

from tablepulse.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, plain_words, random_words, table


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def brute_force_contamination(text, items):
    words = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_item_ids - {None}),
    )


def test_find_contamination_matches_brute_force(spark, both_paths):
    rng = random.Random(3)
    small_vocab_texts = [
        " ".join(rng.choices(["a", "B", "a", "é"], k=rng.randint(10, 60)))
        for _ in range(70)
    ]
    passages = [random_words(rng, 30) for _ in range(6)]
    items = [
        *enumerate(
            [
                *small_vocab_texts[:10],
                *map(" ".join, passages),
                "x " * 12,
                "Three short words",
                "solo",
                "",
                None,
            ]
        )
    ]
    items += [items[12], (None, "nameless item of five words"), (99, "Élan " * 10)]
    texts = [*small_vocab_texts[10:], "x " * 9, "x " * 50, "élan " * 10]
    texts += ["three SHORT, words; solo", "nameless item of five words"]
    for passage in passages * 10:
        start = rng.randrange(20)
        excerpt = passage[start : start + rng.randint(8, 13)]
        texts.append(
            " ".join(
                random_words(rng, rng.randint(0, 8))
                + excerpt
                + random_words(rng, start % 3)
            )
        )
    contamination_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert [
        (
            n_words,
            n_hit,
            [position for span in spans for position in range(*span)],
            item_ids,
        )
        for _, n_words, n_hit, spans, item_ids in collect_sorted_rows(contamination_df)
    ] == [brute_force_contamination(text, items) for text in texts]


def test_winnowing_keeps_about_a_third_of_the_positions(spark):
    text = " ".join(map(str, range(9000)))
    assert (
        2800 < winnow(documents(spark, [(1, text)]).select("text"), 10).count() < 3200
    )


def test_drop_contaminated_filters_per_row_with_null_and_duplicate_ids(spark):
    leaked_text = "one two three four five six seven eight nine ten"
    clean_rows = [(1, "fine"), (1, "fine"), (2, None), (3, ""), (None, "fine")]
    source_df = documents(
        spark,
        [
            *clean_rows,
            (1, leaked_text),
            (None, leaked_text),
            (4, "filler " * 200_000 + leaked_text),
        ],
    )
    clean_df = drop_contaminated(source_df, benchmark(spark, [(0, leaked_text)]))
    assert clean_df.dtypes == source_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows


def test_empty_inputs_produce_no_matches(spark):
    assert collect_sorted_rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, 0, [], [])]
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
