"""Extract the main text of web pages as their highest-scoring token span (Pasternack and Roth, 2009).

A word's score is the probability that words in its context are main text. A tag's penalty is proportional to the
probability that tags in its context are outside the main text. Both probabilities are estimated from labelled pages,
and one linear scan then finds the contiguous region with the highest total.
"""

from __future__ import annotations

import difflib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.llm.expressions import text_or_empty
from tablepulse.llm.html_tokens import (
    ARTICLE,
    LINK_WORDS,
    PLAIN,
    TAG,
    Token,
    tokenize_html,
)
from tablepulse.llm.tasks import map_batches, map_texts, iter_text_chunks

Context = tuple[str, str, str]

_TAG_COST = 3.25
_INSET_PROBABILITY = 0.1
_PRIOR_TOKENS = 10
_BODY_TEXT_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 inline p pre".split())


@dataclass(frozen=True)
class TokenWeights:
    """Main-text probability for each observed context. Unseen contexts fall back to a prior based on their markup."""

    chances: Mapping[Context, float] = field(default_factory=dict)

    def main_text(self, page: str) -> str:
        """Return the text of the highest-scoring region, excluding text runs with a low main-text probability."""
        tokens = tokenize_html(page)
        probabilities = [
            self.chances.get(token[:3]) or _get_prior_probability(*token[:3])
            for token in tokens
        ]
        region = find_max_score_region(
            token.count
            * (_TAG_COST * (probability - 1) if token.kind == TAG else probability)
            for token, probability in zip(tokens, probabilities)
        )
        fragments = (
            token.text
            for token, probability in zip(tokens[region], probabilities[region])
            if probability > _INSET_PROBABILITY or token.text.isspace()
        )
        return " ".join("".join(fragments).split())


def find_max_score_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum subarray as a slice, or an empty slice if no score is positive."""
    best_region = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for end, score in enumerate(scores, start=1):
        total += score
        if total <= 0:
            start, total = end, 0.0
        elif total > best_total:
            best_region, best_total = slice(start, end), total
    return best_region


def extract_main_text(
    pages: DataFrame,
    weights: TokenWeights,
    keep_cols: Sequence[str] = ("page_id", "url"),
    html_col: str = "html",
) -> DataFrame:
    """Return ``keep_cols`` unchanged and the extracted main ``text`` for every row, without a shuffle.

    Character references are decoded, and blocks and words are joined by single spaces. Null HTML is treated as empty,
    and a page without main text yields an empty string. Duplicate rows are preserved, and other columns are ignored.
    """
    passthrough_cols = {
        name: column(name) for name in keep_cols if name.lower() != "text"
    }

    def extract(chunk: list[str]) -> Iterable[tuple[str]]:
        return zip(map(weights.main_text, chunk))

    return map_texts(
        pages, passthrough_cols, text_or_empty(html_col), extract, "text string"
    )


def fit_weights_from_labels(
    pages: DataFrame, html_col: str = "html", label_col: str = "main_text"
) -> TokenWeights:
    """Fit token weights on pages labelled with their main text. Rows with a null label are skipped."""

    def find_labelled_tokens(tokens: list[Token], label: str) -> set[int]:
        words = [
            (index, word)
            for index, token in enumerate(tokens)
            for word in token.text.split()
        ]
        blocks = difflib.SequenceMatcher(
            None, [word for _, word in words], label.split()
        ).get_matching_blocks()
        match_counts = Counter(
            index
            for start, _, size in blocks
            for index, _ in words[start : start + size]
        )
        matched_indices = {
            index
            for index, count in match_counts.items()
            if 2 * count >= tokens[index].count
        }
        matched_span = range(
            min(matched_indices, default=0), max(matched_indices, default=0)
        )
        return matched_indices | {
            index for index in matched_span if tokens[index].kind == TAG
        }

    labelled_pages = pages.filter(column(label_col).isNotNull())
    return _learn(
        labelled_pages.select(
            column(label_col), text_or_empty(html_col).cast("binary")
        ),
        find_labelled_tokens,
    )


def fit_weights_from_landmarks(
    pages: DataFrame, html_col: str = "html"
) -> TokenWeights:
    """Fit token weights on pages that mark their main text with a landmark such as ``<article>`` or ``<main>``."""

    def find_article_tokens(tokens: list[Token], _: str) -> set[int]:
        article_indices = {
            index for index, token in enumerate(tokens) if token.zone == ARTICLE
        }
        return (
            article_indices
            if any(tokens[index].text.strip() for index in article_indices)
            else set()
        )

    return _learn(
        pages.select(F.lit(""), text_or_empty(html_col).cast("binary")),
        find_article_tokens,
    )


def _learn(
    labelled_pages: DataFrame, find_main_tokens: Callable[[list[Token], str], set[int]]
) -> TokenWeights:
    """Fit weights from token counts per context over (label, page) rows. Collects at most a few hundred contexts."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_counts, main_counts = Counter(), Counter()
        for chunk, pages in iter_text_chunks(batches):
            for label, page in zip(chunk[0].to_pylist(), pages):
                tokens = tokenize_html(page)
                main_indices = find_main_tokens(tokens, label)
                for index, token in enumerate(tokens if main_indices else []):
                    total_counts[token[:3]] += token.count
                    main_counts[token[:3]] += token.count * (index in main_indices)
        if total_counts:
            yield pa.record_batch(
                {
                    "context": [*total_counts],
                    "seen": [*total_counts.values()],
                    "inside": [*map(main_counts.get, total_counts)],
                }
            )

    counts = map_batches(
        labelled_pages.toDF("label", "page"),
        count_tokens,
        "context array<string>, seen long, inside long",
    )
    totals = counts.groupBy("context").agg(F.sum("seen"), F.sum("inside")).collect()
    return TokenWeights(
        {
            tuple(context): (
                main_count + _PRIOR_TOKENS * _get_prior_probability(*context)
            )
            / (total_count + _PRIOR_TOKENS)
            for context, total_count, main_count in totals
        }
    )


def _get_prior_probability(kind: str, zone: str, element: str) -> float:
    if zone == ARTICLE:
        return 0.99
    if zone != PLAIN:
        return 0.001
    if kind == TAG:
        return 0.95 if element in _BODY_TEXT_TAGS else 0.3
    return 0.15 if kind == LINK_WORDS else 0.9
