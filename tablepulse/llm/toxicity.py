"""Toxicity scoring with a string-kernel SVM trained on labeled sentences to detect insults.

Training uses multiple-instance learning (Andrews et al., 2002): a sentence is a bag of words that is toxic if any of
its words is. Every word in a clean sentence is a negative example, and the highest-evidence word in a toxic sentence
is a positive example. With document-level labels, the same approach first identifies the toxic sentences. A text's
score is based on its three highest word margins, so an insult is not diluted in a long text.

The kernel is robust to inserted letters. Words split by other characters or spelled out letter by letter are also
scored in joined form. The same applies to a learned insult split by a space, unless both halves are benign words.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions.columns import column
from tablepulse.llm.arrays import fit_logistic
from tablepulse.llm.expressions import text_or_empty, unpack_row
from tablepulse.llm.string_kernel import WordSvm, fit_word_svm
from tablepulse.llm.tasks import map_texts
from tablepulse.operators.joins import Lookup
from tablepulse.runtime import materialize

THRESHOLD = 0.7

_TOP_TOXIC_WORD_COUNT = 3
_MAX_WORD_LENGTH = 24
_STEM_LENGTHS = range(4, 9)
_BENIGN_USAGE_RATE = 0.1
_TOKEN_CACHE_SIZE = 300_000
_CALIBRATION_RIDGE = 0.1
_LETTERS = re.compile(r"[^\W\d_]+")
_SPACED_LETTERS = re.compile(r" (?:[^\W\d_] ){2,}[^\W\d_]\b")
_SENTENCE_BREAK = r"(?<=[.!?])\s+|\n"
_RAW_SCORE_SCHEMA = "offence double, insult string"


@dataclass(frozen=True)
class WordClassifier:
    """A word-level SVM and its ``split_words``: space-separated word halves that are also scored as one word."""

    svm: WordSvm
    split_words: Sequence[str] = ()


@dataclass(frozen=True)
class ToxicityModel:
    """A word classifier and the logistic calibration that maps a text's highest margins to its score."""

    classifier: WordClassifier
    slope: float
    intercept: float

    @classmethod
    def untrained(cls) -> ToxicityModel:
        """Return a model that scores every text as 0."""
        return cls(
            WordClassifier(WordSvm(np.empty(0, np.int64), np.empty(0), -1.0)),
            0.0,
            -math.inf,
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic_documents: int = 1500,
    max_clean_documents: int = 3000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on documents that have ``doc_id, toxic`` labels, sampled by a hash of the id.

    Label rows containing nulls are ignored, documents with conflicting labels count as toxic, and texts are
    deduplicated within each class. Returns an ``untrained`` model if no word separates toxic texts from clean ones,
    for example when only one class is present.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    toxic, clean = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for label, limit in ((True, max_toxic_documents), (False, max_clean_documents))
    )
    texts = documents.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    sample = materialize(
        texts.join(F.broadcast(toxic.union(clean)), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    classifier = fit_sentence_svm(label_sentences(sample))
    if classifier is None:
        return ToxicityModel.untrained()
    scored_df = map_texts(
        sample,
        {"toxic": F.col("toxic").cast("int")},
        F.col("text"),
        _TextScorer(classifier).read,
        _RAW_SCORE_SCHEMA,
    )
    histogram = scored_df.groupBy("toxic", F.round("offence", 2)).count()
    classes, raw_scores, counts = map(np.array, zip(*sorted(histogram.collect())))
    features = np.column_stack([raw_scores, np.ones(len(counts))])
    return ToxicityModel(
        classifier,
        *fit_logistic(features, classes, counts, _CALIBRATION_RIDGE).tolist(),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score the full text of every row without a shuffle, returning ``doc_id, score, insult``.

    ``score`` ranges from 0 to 1. ``insult`` is the highest-margin word, case-folded, or null if it is not classified
    as an insult. Null or empty texts score as benign. Ids are passed through and may be null or duplicated. Other
    columns are ignored.
    """
    return _score_documents(
        documents, {"doc_id": column(id_col)}, model, text_col
    ).select("doc_id", "score", "insult")


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return unpack_row(
        _score_documents(documents, {"row": F.struct("*")}, model, text_col).filter(
            F.col("score") < threshold
        )
    )


def label_sentences(documents: DataFrame) -> DataFrame:
    """Derive ``sentence, toxic`` labels from ``text, toxic`` rows.

    Clean texts contribute all their sentences. Toxic texts contribute only those with positive evidence of an insult.
    """
    bags = _with_bag_of_words(
        documents.select(
            F.explode(F.split("text", _SENTENCE_BREAK)).alias("sentence"), "toxic"
        )
    )
    toxic_sentences = _with_top_evidence_word(bags, _count_word_contexts(bags)).filter(
        "evidence > 0"
    )
    return (
        bags.filter("NOT toxic")
        .select("sentence", "toxic")
        .union(toxic_sentences.select("sentence", F.lit(True)))
    )


def fit_sentence_svm(
    sentences: DataFrame,
    max_toxic_words: int = 2000,
    max_clean_words: int = 50_000,
    max_landmarks: int = 500,
) -> WordClassifier | None:
    """Fit a word classifier on ``sentence, toxic`` rows, or return ``None`` if either class has no words.

    Words are counted on the cluster. The most frequent in each class, up to the given limits, are used for training.
    """
    bags = _with_bag_of_words(
        sentences.select("sentence", F.col("toxic").cast("boolean")).dropna()
    )
    word_counts = _count_word_contexts(bags)
    toxic_words = (
        _with_top_evidence_word(bags, word_counts)
        .selectExpr("word", "in_toxic AS cost")
        .distinct()
    )
    clean_words = word_counts.filter("in_clean > 0").selectExpr(
        "word", "in_clean AS cost"
    )
    toxic_costs, clean_costs = (
        dict(words.orderBy(F.desc("cost"), F.xxhash64("word")).limit(limit).collect())
        for words, limit in (
            (toxic_words, max_toxic_words),
            (clean_words, max_clean_words),
        )
    )
    if not toxic_costs or not clean_costs:
        return None
    svm = fit_word_svm(toxic_costs, clean_costs, max_landmarks)
    insults = itertools.compress(toxic_costs, svm.margins([*toxic_costs]) > 0)
    splits = [
        (word[:index], word[index:])
        for word in insults
        for index in range(1, len(word))
    ]
    return WordClassifier(
        svm,
        [
            " ".join(pair)
            for pair in splits
            if not all(part in clean_costs for part in pair)
        ],
    )


def _with_bag_of_words(sentences: DataFrame) -> DataFrame:
    """Add a ``words`` column by tokenizing each ``sentence``."""

    def extract_words(chunk: list[str]) -> Iterator[tuple[list[str]]]:
        return (
            (
                [
                    word
                    for token in _tokenize(sentence)
                    for word in _get_token_variants(token)
                ],
            )
            for sentence in chunk
        )

    passthrough_cols = {name: F.col(name) for name in sentences.columns}
    return materialize(
        map_texts(
            sentences,
            passthrough_cols,
            F.col("sentence"),
            extract_words,
            "words array<string>",
        )
    )


def _count_word_contexts(bags: DataFrame) -> DataFrame:
    """Count each word's distinct (previous word, next word) contexts per class, so duplicate passages count once."""
    context_hash = "xxhash64(get(words, at - 1), 0, get(words, at + 1))"
    contexts = bags.selectExpr(
        "toxic",
        f"inline(transform(words, (each, at) -> struct(each AS word, {context_hash})))",
    )
    count_exprs = F.expr("count_if(toxic) AS in_toxic"), F.expr(
        "count_if(NOT toxic) AS in_clean"
    )
    return materialize(contexts.distinct().groupBy("word").agg(*count_exprs))


def _compute_word_log_odds(word_counts: DataFrame) -> DataFrame:
    """Compute, for each word seen in toxic text, the log-odds that it or one of its stems is an insult.

    Benign words are assumed to occur in proportion to class size, and insults much less often in the clean class.
    The prior assumes one insult in the whole vocabulary, which allows about one false positive.
    """
    toxic_total, clean_total, vocab_size = word_counts.agg(
        F.sum("in_toxic"), F.sum("in_clean"), F.expr("count_if(in_toxic > 0)")
    ).first()
    clean_fraction = clean_total / (toxic_total + clean_total) if vocab_size else 0
    toxic_log_ratio = math.log(
        (1 - clean_fraction * _BENIGN_USAGE_RATE) / (1 - clean_fraction)
    )
    log_odds = (
        F.sum("in_toxic") * toxic_log_ratio
        + F.sum("in_clean") * math.log(_BENIGN_USAGE_RATE)
        - math.log(vocab_size or 1)
    )
    stem_exprs = [
        f"IF(length(word) > {length}, left(word, {length}) || '-', NULL)"
        for length in _STEM_LENGTHS
    ]
    features_df = word_counts.selectExpr(
        "*", f"explode(array_compact(array(word, {', '.join(stem_exprs)}))) AS cue"
    )
    scored_df = features_df.filter("in_toxic > 0").join(
        features_df.groupBy("cue").agg(log_odds.alias("odds")), "cue"
    )
    return scored_df.groupBy("word", "in_toxic").agg(F.max("odds").alias("evidence"))


def _with_top_evidence_word(bags: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each distinct toxic ``sentence`` with ``word, evidence, in_toxic`` for its highest-evidence word."""
    toxic_bags = (
        bags.filter("toxic").distinct().withColumn("key", F.xxhash64("sentence"))
    )
    candidates = toxic_bags.select(
        "key", F.explode(F.array_distinct("words")).alias("word")
    )
    top_word_expr = F.max(F.struct("evidence", "in_toxic", "word")).alias("witness")
    top_words = (
        Lookup.store(_compute_word_log_odds(word_counts))
        .attach(candidates, ["word"])
        .groupBy("key")
        .agg(top_word_expr)
    )
    return toxic_bags.join(top_words, "key").select("sentence", "witness.*")


def _score_documents(
    documents: DataFrame,
    passthrough_cols: Mapping[str, Column],
    model: ToxicityModel,
    text_col: str,
) -> DataFrame:
    scored_df = map_texts(
        documents,
        passthrough_cols,
        text_or_empty(text_col),
        _TextScorer(model.classifier).read,
        _RAW_SCORE_SCHEMA,
    )
    return scored_df.withColumn(
        "score", 1 / (1 + F.exp(-(F.col("offence") * model.slope + model.intercept)))
    )


class _TextScorer:
    """Applies the classifier to texts, using a bounded cache of token margins."""

    def __init__(self, classifier: WordClassifier) -> None:
        self.svm = classifier.svm
        self.margins = {"": -1.0}
        self.split_words = ahocorasick.Automaton()
        for split_word in classifier.split_words:
            self.split_words.add_word(split_word, split_word)
        self.split_words.make_automaton()

    def read(self, texts: Sequence[str]) -> Iterator[tuple[float, str | None]]:
        """Yield each text's sum of top margins, each clipped to [-1, 1], and its top token if that is an insult."""
        token_lists = [
            _tokenize(text) + self._split_words_in(text) + [""] * _TOP_TOXIC_WORD_COUNT
            for text in texts
        ]
        self._learn(set().union(*token_lists))
        for tokens in token_lists:
            margins = np.fromiter(
                map(self.margins.__getitem__, tokens), float, len(tokens)
            )
            top_margins = np.sort(margins)[-_TOP_TOXIC_WORD_COUNT:].clip(-1, 1).tolist()
            yield sum(top_margins), (
                tokens[margins.argmax()] if top_margins[-1] > 0 else None
            )

    def _split_words_in(self, text: str) -> list[str]:
        padded = f" {text.casefold()} "
        matches = self.split_words.iter(padded) if len(self.split_words) else ()
        return [
            pair
            for end, pair in matches
            if not padded[end - len(pair)].isalpha() and not padded[end + 1].isalpha()
        ]

    def _learn(self, tokens: set[str]) -> None:
        if len(self.margins) > _TOKEN_CACHE_SIZE:
            self.margins = dict(
                itertools.islice(self.margins.items(), _TOKEN_CACHE_SIZE // 2)
            )
        variants_by_token = {
            token: _get_token_variants(token)
            for token in tokens.difference(self.margins)
        }
        uncached_words = list(
            set().union(*variants_by_token.values()).difference(self.margins)
        )
        self.margins.update(
            zip(uncached_words, self.svm.margins(uncached_words).round(9).tolist())
        )
        for token, variants in variants_by_token.items():
            if token not in self.margins:
                self.margins[token] = max(
                    map(self.margins.__getitem__, variants), default=-1.0
                )


def _tokenize(text: str) -> list[str]:
    """Case-fold and split on whitespace, adding each run of space-separated letters as an extra token."""
    normalized = " " + text.casefold().replace("\n", " ")
    return normalized.split() + [
        run.lstrip() for run in _SPACED_LETTERS.findall(normalized)
    ]


def _get_token_variants(token: str) -> list[str]:
    """Return a token's letter runs and their concatenation, splitting very long ones into overlapping windows."""
    if len(token) <= _MAX_WORD_LENGTH and token.isalpha():
        return [token]
    runs = _LETTERS.findall(token)
    stride = _MAX_WORD_LENGTH // 2
    words = [*runs, "".join(runs)] if len(runs) > 1 else runs
    return [
        word[i : i + _MAX_WORD_LENGTH]
        for word in words
        for i in range(0, max(len(word) - stride, 1), stride)
    ]
