"""Validate the built-in corpus queries on the sample tables against reference SQL, Python or held-out labels."""

import base64
import hashlib
import html
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tablepulse.llm import queries, queries_sql
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import find_connected_components, plain_words
from tests.llm.test_near_duplicates import shingle_counts, multiset_jaccard
from tests.llm.test_packing import get_packed_sequences, tokenizer_path
from tests.llm.test_pii import base_spans, find_undetected_cards


def column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return column_by_id(data_dir, "documents", "text")


def test_archived_pages(spark, data_dir):
    first_id_by_page, expected = {}, []
    for page_id, page in column_by_id(data_dir, "pages", "html").items():
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        warc_fields = (
            ("response", None)
            if first_id_by_page.setdefault(page, page_id) == page_id
            else ("revisit", first_id_by_page[page])
        )
        expected.append((page_id, len(page.encode()), digest, *warc_fields))
    assert_rows(queries.archived_pages(spark, data_dir), expected)


def test_near_duplicate_documents(spark, data_dir, texts):
    ids = list(texts)
    counts = [*map(shingle_counts, texts.values())]
    shingles = [set(map(hash, doc_counts)) for doc_counts in counts]

    def is_near_duplicate(i, j):
        return (
            not shingles[i].isdisjoint(shingles[j])
            and multiset_jaccard(counts[i], counts[j]) >= 0.8
        )

    expected = [
        (doc_id, ids[min(members)])
        for doc_id, members in zip(
            ids, find_connected_components(len(ids), is_near_duplicate)
        )
    ]
    assert (
        collect_sorted_rows(
            queries.near_duplicate_documents(spark, data_dir), "doc_id", "class_id"
        )
        == expected
    )


def test_document_shards(spark, data_dir, texts):
    result_df = queries.document_shards(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows = result_df.collect()
    slots_by_shard = defaultdict(list)
    for row in rows:
        text = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert row.grown_shard in (row.shard, 40)
        slots_by_shard[row.shard].append(row.slot)
    assert len(rows) == len(texts) and sorted(slots_by_shard) == list(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.85), ("sf0.1", 0.92)])
def test_toxicity_scores_on_held_out_labels(spark, data_root, scale, least_f1):
    """Some texts labelled toxic contain no insult, so even a hand-curated lexicon scores just below 0.95 F1."""
    labels = column_by_id(f"{data_root}/{scale}", "labels", "toxic")
    rows = queries.toxicity_scores(spark, f"{data_root}/{scale}").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least_f1
    ), confusion


def test_license_notices(spark, data_dir, texts):
    labels = dict(zip(queries.BASE_LICENSE_PHRASES, ("gpl", "apache", "cc-by", "mit")))
    expected = []
    for doc_id, words in zip(texts, map(plain_words, texts.values())):
        ngrams = [
            (start, " ".join(words[start : start + size]))
            for size in (2, 4)
            for start in range(len(words) - size + 1)
        ]
        matches = {start: labels[ngram] for start, ngram in ngrams if ngram in labels}
        positions = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *positions,
                ",".join(sorted({*matches.values()})),
            )
        )
    assert_rows(
        queries.license_notices(spark, data_dir).drop("labels", "score"), expected
    )


def test_benchmark_contamination(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        data_dir,
        queries_sql.BENCHMARK_CONTAMINATION,
    )


def test_page_main_texts(spark, data_dir):
    expected = []
    for page_id, page in column_by_id(data_dir, "pages", "html").items():
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, text, len(text)))
    assert_rows(queries.page_main_texts(spark, data_dir).drop("url"), expected)


def test_personal_data_spans(spark, data_dir, texts):
    def serialize_spans(spans):
        return ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )

    expected = []
    for doc_id, spans in zip(texts, map(base_spans, texts.values())):
        counts = Counter(span[0] for span in spans)
        serialized = serialize_spans(
            spans + find_undetected_cards(spans, texts[doc_id])
        )
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                counts["email"],
                counts["ip"],
                counts["card"],
                counts["phone"],
                digest,
                serialized,
            )
        )
    assert_rows(queries.personal_data_spans(spark, data_dir), expected)


def test_packed_sequences(spark, data_dir, texts):
    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch_fast(
        [*texts.values()], add_special_tokens=False
    )
    expected = []
    for doc_id, token_ids in zip(
        texts, (np.array([*encoding.ids, 1], "<u4") for encoding in encodings)
    ):
        chunks = np.split(token_ids, range(4096, len(token_ids), 4096))
        expected += [
            (doc_id, n, n * 4096, len(chunk), zlib.crc32(chunk.tobytes()))
            for n, chunk in enumerate(chunks)
        ]
    rows = queries.packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert (
        len(get_packed_sequences(rows, 4096))
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_embedding_components(spark, data_dir):
    assert_matches_sql(
        queries.embedding_components(spark, data_dir),
        data_dir,
        queries_sql.EMBEDDING_COMPONENTS,
    )
