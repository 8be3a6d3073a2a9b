import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablepulse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    get_packing_certificates,
    compute_bin_lower_bound,
    pack_pieces,
)
from tablepulse.llm.tokenization import ID_TYPE, CachingEncoder, tokenize_to_pieces
from tests.llm.corpus import documents, random_words, table


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def optimal_bin_count(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate(bin_loads)
        if load + first <= capacity
    ]
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in [*candidates, (*bin_loads, first)]
    )


def get_packed_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(
            piece.length or 0 for piece in sequences[row.sequence_id]
        )
        assert row.offset + (row.length or 0) <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_lower_bound_never_exceeds_optimum_and_is_usually_tight():
    rng, tight_count = random.Random(1), 0
    for _ in range(400):
        capacity = rng.randint(1, 30)
        lengths = [rng.randint(0, capacity) for _ in range(rng.randint(1, 8))]
        lower_bound = compute_bin_lower_bound(np.array(lengths), capacity)
        optimum = optimal_bin_count(lengths, capacity)
        bin_ids = best_fit_decreasing(np.array(lengths), capacity)
        assert (
            lower_bound <= optimum <= bin_ids.max() + 1
            and np.bincount(bin_ids, lengths).max() <= capacity
        )
        tight_count += lower_bound == optimum
    assert tight_count > 390


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [([51] * 9, 9), ([34] * 10, 5), ([26] * 12, 4), ([70] * 4 + [35] * 4, 6)],
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bins):
    assert compute_bin_lower_bound(np.array(lengths), 100) == bins


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit_decreasing(np.array([1, 4, 7, 5]), 10).tolist() == [1, 1, 0, 1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    fragments = [
        *"aAJsΣσİß×ÿ'1.,;?*é😀中\x00\x1c\x85\xa0\u2028\u030c\u200b\n\t    ",
        "'ll",
        "word",
        "Word",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    encoder = CachingEncoder(tokenizer, end_id=1, cached_words=100)
    assert encoder.goes_by_words == name.startswith("word")
    for start in range(0, len(texts), 100):
        for text, token_ids in zip(
            texts[start:], encoder.encode(texts[start : start + 100])
        ):
            assert np.frombuffer(token_ids, ID_TYPE).tolist() == [
                *tokenizer.encode(text, add_special_tokens=False).ids,
                1,
            ]


def test_document_tokens_round_trip_through_packed_sequences(spark):
    rng, capacity = random.Random(3), 64
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(40))))
        for doc_id in range(100)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, "a " * 63),
        (103, "a " * 64),
        (None, " ".join(random_words(rng, 30_000))),
    ]
    packed_df = pack_pieces(
        tokenize_to_pieces(
            documents(spark, rows), tokenizer_path(), capacity, end_id=1
        ),
        capacity,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in sequence_rows
    }
    tokens_by_doc = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert piece.start == len(tokens_by_doc[piece.doc_id]) == piece.piece * capacity
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def test_repacking_across_partitions_approaches_global_lower_bound(spark):
    rng, capacity = random.Random(4), 1000
    rows = (
        [(doc_id, rng.randint(100, 600)) for doc_id in range(3000)]
        + [(7, 500)] * 50
        + [(None, None), (8, 1000)]
    )
    packed_df = pack_pieces(
        table(spark, rows, "doc_id long, length long"), capacity, partition_pieces=250
    )
    packed_rows = packed_df.collect()
    certificates = get_packing_certificates(packed_df).collect()
    assert (
        Counter((row.doc_id, row.length) for row in packed_rows) == Counter(rows)
        and packed_rows[0].serial == "own serial"
    )
    assert (
        min(cert.gap for cert in certificates) == 0
        and max(cert.exchange for cert in certificates) >= 2
    )
    lower_bound = compute_bin_lower_bound(
        np.array([length or 0 for _, length in rows]), capacity
    )
    assert (
        lower_bound
        <= len(get_packed_sequences(packed_rows, capacity))
        == sum(cert.sequences for cert in certificates)
        <= 1.015 * lower_bound
    )


def test_oversized_piece_raises_and_empty_input_returns_no_rows(spark):
    with pytest.raises(Exception, match="length 11 does not fit"):
        pack_pieces(table(spark, [(11,)], "length long"), 10)
    assert (
        pack_pieces(
            tokenize_to_pieces(documents(spark, []), tokenizer_path(), 10, end_id=1), 10
        ).collect()
        == []
    )
