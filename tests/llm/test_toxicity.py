"""The insults and their obfuscated variants in these tests are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablepulse.llm.string_kernel import GAP_DECAY, WordSvm, kernel_matrix
from tablepulse.llm.toxicity import (
    drop_toxic,
    fit_sentence_svm,
    label_sentences,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, random_words, table

INSULTS = ["dunderhead", "nitwit", "blockhead", "chump"]


def reference_kernel(a, b):
    def extract_features(word):
        features, padded = Counter(), f"^{word}$"
        for indices in combinations(range(len(padded)), 3):
            features[tuple(padded[i] for i in indices)] += GAP_DECAY ** (
                indices[2] - indices[0]
            )
        return features

    def dot_product(left, right):
        return sum(value * right[key] for key, value in left.items())

    a, b = extract_features(a), extract_features(b)
    return dot_product(a, b) / (dot_product(a, a) * dot_product(b, b)) ** 0.5


def make_text_with_insults(rng, insults):
    sentences = [random_words(rng, rng.randint(3, 12)) for _ in range(8)]
    for insult in insults:
        sentence = rng.choice(sentences)
        sentence.insert(rng.randrange(len(sentence)), insult)
    return " ".join(" ".join(sentence) + "." for sentence in sentences)


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        (
            n,
            make_text_with_insults(
                rng, rng.sample(INSULTS, rng.randint(1, 2) * (n % 4 == 0))
            ),
            n % 4 == 0,
        )
        for n in range(240)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    edge_case_labels = [(None, 1), (1, None), (0, 0), (2, 0), (999, 1)]
    documents_df = documents(
        spark, [(n, text) for n, text, _ in corpus] + [(None, "x"), (5, None)]
    )
    return train_toxicity_model(
        documents_df,
        labels(spark, [(n, int(toxic)) for n, _, toxic in corpus] + edge_case_labels),
    )


def test_kernel_and_margins_match_reference():
    words = ["a", "nitwit", "niitwxit", "mississippi", "éñ中😀", "tiwtin"]
    landmarks = ["nitwit", "miss", "éñ中", "a"]
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    assert kernel_matrix(words, landmarks) == pytest.approx(expected)
    coefficients = np.array([2, -1, 0.5, 1])
    assert WordSvm.of(landmarks, coefficients, -0.3).margins(words) == pytest.approx(
        expected @ coefficients - 0.3
    )


def test_labels_only_sentences_with_insults_as_toxic(spark, corpus):
    labelled_df = table(spark, corpus, "doc_id long, text string, toxic boolean")
    sentences = label_sentences(labelled_df).collect()
    assert sum(row.toxic for row in sentences) >= 60
    assert all(
        row.toxic == any(insult in row.sentence for insult in INSULTS)
        for row in sentences
    )


def test_detects_obfuscated_insults_without_flagging_unseen_clean_texts(spark, model):
    rng = random.Random(2)
    obfuscated = ["NITWIT!!", "n.i.t.w.i.t", "c h u m p", "block*head", "ba,chump"]
    obfuscated += ["dunderxhead", "bloockhead", "nitwiit", "Dunder head", "ch ump"]
    texts = [make_text_with_insults(rng, [word]) for word in obfuscated] + [
        make_text_with_insults(rng, []) for _ in range(100)
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(texts)), model)
    )
    assert [insult for _, score, insult in scores if score >= 0.7] == [
        word.lower() for word in obfuscated
    ]


def test_two_non_toxic_words_are_not_merged_into_an_insult(spark):
    sentences = [(f"{word} blockhead", True) for word in ("you", "a", "one")]
    sentences += [
        (f"{word} {half}", False)
        for word in ("you", "a", "one")
        for half in ("block", "head")
    ]
    split_words = fit_sentence_svm(
        table(spark, sentences, "sentence string, toxic boolean")
    ).split_words
    assert "bloc khead" in split_words and "block head" not in split_words


def test_edge_case_rows_are_classified_on_full_text(spark, model):
    long_text = " ".join(random_words(random.Random(3), 200_000))
    clean_rows = [
        (1, ""),
        (1, ""),
        (2, None),
        (3, long_text),
        (4, "ba" * 50_000),
        (5, "kerach umpliba"),
        (None, "12 ?"),
    ]
    source_df = documents(
        spark, [*clean_rows, (3, long_text + " chump"), (None, "nitwit")]
    )
    filtered_df = drop_toxic(source_df, model)
    assert filtered_df.dtypes == source_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "score") == [
        (*row, "own score") for row in clean_rows
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_scores_are_zero_without_toxic_training_examples(spark):
    documents_df = documents(spark, [(1, "a nitwit"), (2, None)])
    untrained_model = train_toxicity_model(documents_df, labels(spark, [(1, 0)]))
    assert collect_sorted_rows(score_toxicity(documents_df, untrained_model)) == [
        (1, 0, None),
        (2, 0, None),
    ]
