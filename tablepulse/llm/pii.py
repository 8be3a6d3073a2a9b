"""PII detection and redaction using weak supervision (Ratner et al., 2016), with all text processing in Spark SQL.

Format, gazetteer and context labelers vote on candidate spans. Spark counts each vote pattern across the corpus,
which produces at most a few thousand rows. Expectation-maximization uses these counts to estimate each labeler's
reliability per PII kind, without manual labels. The resulting probabilities are the training targets for a logistic
span classifier, which also uses context features that no labeler votes on.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column, constant
from tablepulse.llm.arrays import fit_logistic, sigmoid
from tablepulse.llm.expressions import let, prefix_scan, text_or_empty, pack_row
from tablepulse.llm.pii_labelers import LABELERS, candidates
from tablepulse.runtime import materialize

_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 20
# Assume labelers are better than chance but imperfect, and bound the class prior so it cannot dominate the votes.
_RELIABILITY_RANGE = (0.55, 0.995)
_SHARE_RANGE = (0.15, 0.85)
_EM_STEPS, _RIDGE = 200, 0.1


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and logistic weights (intercept, votes, context features) for each PII kind."""

    reliabilities: Mapping[str, Mapping[str, float]]
    weights: Mapping[str, list[float]]

    @classmethod
    def fit(cls, candidates_df: DataFrame) -> SpanClassifier:
        """Fit the classifier on all rows of a DataFrame with a ``candidates`` column."""
        patterns = (
            candidates_df.select(F.inline_outer("candidates"))
            .groupBy("kind", "votes", "traits")
            .count()
            .collect()
        )
        reliabilities, weights = {}, {}
        for kind, rows in itertools.groupby(
            sorted(row for row in patterns if row.kind), lambda row: row.kind
        ):
            votes, context_features, counts = (
                np.array(part, float) for part in zip(*(row[1:] for row in rows))
            )
            reliability, posteriors = estimate_reliabilities(votes, counts)
            features = np.column_stack([np.ones(len(counts)), votes, context_features])
            reliabilities[kind] = dict(zip(LABELERS, reliability.tolist()))
            weights[kind] = fit_logistic(features, posteriors, counts, _RIDGE).tolist()
        return cls(reliabilities, weights)

    def spans(self, candidate_spans: Column) -> Column:
        """Return the base candidates, plus those that the classifier accepts and that have a positive vote sum.

        Accepted candidates fully contained in a base span are redundant and are dropped.
        """
        weights = constant(self.weights, "map<string,array<double>>")

        def sum_array(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

        def classify_span(span: Column) -> Column:
            features = F.concat(F.array(F.lit(1)), span["votes"], span["traits"])
            logit = sum_array(
                F.zip_with(
                    F.try_element_at(weights, span["kind"]),
                    features,
                    lambda w, x: w * x,
                )
            )
            fields = [
                span[name].alias(name) for name in ("kind", "start", "end", "base")
            ]
            is_accepted = span["base"] | ((logit >= 0) & (sum_array(span["votes"]) > 0))
            return F.when(
                is_accepted,
                F.struct(*fields, (1 / (1 + F.exp(-logit))).alias("confidence")),
            )

        return let(
            F.array_compact(F.transform(candidate_spans, classify_span)),
            _drop_contained_spans,
        )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and each vote pattern's PII probability, assuming independent errors."""
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    class_prior = 0.5
    n_votes = counts @ np.abs(votes)
    covered_counts = counts * votes.any(axis=1)
    for _ in range(_EM_STEPS):
        posteriors = sigmoid(
            np.log(class_prior / (1 - class_prior))
            + votes @ np.log(reliability / (1 - reliability))
        )
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliability = np.clip(
            (n_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (n_votes + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        class_prior = np.clip(
            (covered_counts @ posteriors + 1) / (covered_counts.sum() + 2),
            *_SHARE_RANGE,
        )
    return reliability, posteriors


def find_personal_data(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id, spans`` for every row, using a classifier fitted on these documents. Text is scanned once.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``base`` flag, and the classifier's
    ``confidence``. Spans are sorted by start and then by ``KINDS`` order, and different kinds may overlap. Null text
    is treated as empty. IDs are passed through, so they may be null or duplicated; other columns are ignored.
    """
    candidates_df = documents.select(
        column(id_col).alias("doc_id"),
        candidates(text_or_empty(text_col)).alias("candidates"),
    )
    candidates_df = materialize(candidates_df)
    return candidates_df.select(
        "doc_id",
        SpanClassifier.fit(candidates_df).spans(F.col("candidates")).alias("spans"),
    )


def redact_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier | None = None,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged under the first span's placeholder. Null text stays null. ``length_col`` is updated
    for rows whose text changes. No text is shuffled. If ``classifier`` is omitted, one is fitted on these documents
    in an initial pass.
    """
    text = column(text_col)
    candidate_spans = candidates(text_or_empty(text_col))
    classifier = classifier or SpanClassifier.fit(
        documents.select(candidate_spans.alias("candidates"))
    )
    masked = let(
        classifier.spans(candidate_spans),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)),
    )
    updates = {text_col: F.col("masked"), length_col: F.length("masked")}
    return pack_row(documents, masked=masked).select(
        *[
            F.coalesce(updates.get(name, F.lit(None)), F.col("row")[name]).alias(name)
            for name in documents.columns
        ]
    )


def _drop_contained_spans(spans: Column) -> Column:
    base_ends = prefix_scan(
        F.transform(spans, lambda span: F.when(span["base"], span["end"]).otherwise(0)),
        F.greatest,
    )
    return let(
        base_ends,
        lambda ends: F.filter(
            spans, lambda span, i: span["base"] | (span["end"] > F.get(ends, i))
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in ``text`` with placeholders.

    Uses a character array because each UTF-8 substring call would rescan the text from the start.
    """

    def rebuild_text(characters: Column, redacted_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.get(redacted_ends, index)
            segment = F.concat(
                slice_text(prev_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= prev_end, segment)

        suffix = slice_text(F.element_at(redacted_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    return let(
        F.split(text, ""),
        lambda characters: let(max_ends, lambda ends: rebuild_text(characters, ends)),
    )
