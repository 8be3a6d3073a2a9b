"""Tokenize documents and split their token ids into pieces of bounded length."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablepulse.functions.columns import column
from tablepulse.llm.expressions import text_or_empty
from tablepulse.llm.tasks import map_batches, iter_text_chunks

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2**22
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 200
_PROBE_TEXT = " It's  a\tTest, WORDS.\n\nÉté 2024 \u0301x \r\nΣΑΣ 中文 ... 'll\vend\f. One: two; three?! four#$%&* "
_PLAIN_WORD = "^(?P<letters>[A-Za-z][a-zß-öø-ÿ]*)(?P<marks>[.,:;?!#$%&*]*)$"


def tokenize_to_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces of at most ``max_tokens`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit integers. A null
    or empty text produces one piece containing only ``end_id``. Document ids are passed through and may be null or
    duplicated. Other columns are ignored. The tokenizer JSON file only needs to exist on the driver.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    piece_bytes = max_tokens * ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = CachingEncoder(Tokenizer.from_str(tokenizer_json.value), end_id)
        for chunk, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            rows, pieces, ids = zip(
                *(
                    (row, piece, encoded[start : start + piece_bytes])
                    for row, encoded in enumerate(encoder.encode(texts))
                    for piece, start in enumerate(range(0, len(encoded), piece_bytes))
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk[0].take([*rows]),
                    "piece": pa.array(pieces, pa.int32()),
                    "ids": ids,
                }
            )

    input_df = documents.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).cast("binary")
    )
    pieces_df = map_batches(
        input_df,
        tokenize_batches,
        input_df.select("doc_id").schema.add("piece", "integer").add("ids", "binary"),
    )
    return pieces_df.selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word when doing so does not change the output.

    Caching requires a tokenizer that drops whitespace, ignores case and splits punctuation from words. This is
    detected by encoding a probe text.
    """

    def __init__(
        self, tokenizer: Tokenizer, end_id: int, cached_words: int = _WORD_CACHE_SIZE
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.cached_words = cached_words
        self.ending = np.array([end_id], ID_TYPE).tobytes()
        self.known: dict[str, bytes] = {}
        self.goes_by_words = self._by_words([_PROBE_TEXT]) == [self._whole(_PROBE_TEXT)]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text, followed by the end token id."""
        return [
            ids + self.ending
            for ids in (
                self._by_words(texts) if self.goes_by_words else map(self._whole, texts)
            )
        ]

    def _by_words(self, texts: Sequence[str]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.values.dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        parts = pc.coalesce(
            pc.ascii_lower(letters), words.dictionary
        ), punctuation.fill_null("")
        ids = pc.binary_join_element_wise(*map(self._remembered, parts), b"").take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _remembered(self, words: pa.Array) -> pa.Array:
        if len(self.known) > self.cached_words:
            self.known = dict(
                itertools.islice(self.known.items(), self.cached_words // 2)
            )
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        for misses in itertools.batched(
            itertools.filterfalse(self.known.__contains__, unique_words),
            _WORDS_PER_CALL,
        ):
            self.known.update(zip(misses, self._each(misses)))
        return pa.array(
            list(map(self.known.__getitem__, unique_words)), pa.binary()
        ).take(dict_encoded.indices)

    def _whole(self, text: str) -> bytes:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _each(self, words: Sequence[str]) -> list[bytes]:
        """Encode all words in one tokenizer call, then split the ids by word using the token offsets."""
        text = " ".join(words)
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" ")
        )
        boundaries = (
            np.searchsorted([start for start, _ in encoding.offsets], space_offsets)
            * ID_TYPE.itemsize
        )
        return [
            ids[start:end]
            for start, end in itertools.pairwise([0, *boundaries.tolist(), len(ids)])
        ]
