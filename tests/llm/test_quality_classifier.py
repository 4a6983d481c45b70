"""Test the quality classifier against reference calculations and check its accuracy on unseen texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.quality_classifier import (
    QualityModel,
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from gaugeline.llm.subwords import SubwordFeatures
from tests.llm.corpora import (
    assert_columns_preserved,
    sort_by_id,
    documents,
    random_text,
    split,
    with_clashing_columns,
)

SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=14, shards=2, epochs=3)


def example(number):
    """Return a synthetic text and its label: 1 if clean, 0 if corrupted."""
    text = random_text(number, 60)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{random_text(number, 5)} " * 12,
    ]
    return (corrupted[number % 6], 0) if number % 6 < 3 else (text, 1)


def make_labels_df(spark, ids, labels):
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(pa.table([list(ids), list(labels)], schema))


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(300)))
    docs_df = documents(
        spark, [*texts, texts[0], None, "x"], [*range(300), 0, 300, None]
    )
    labels_df = make_labels_df(
        spark, [*range(300), 0, 300, 301, None], [*labels, None, 0, 1, 1]
    )
    return train_quality_model(
        with_clashing_columns(docs_df), labels_df, SMALL_TRAINING_CONFIG
    )


def test_features_include_words_char_ngrams_trigrams_and_end_marker():
    subwords = SubwordFeatures.of(
        pa.array(["", "é😀 a", "a a a a a", None]), bucket_bits=20
    )
    counts = [
        sorted(np.rint(freqs / freqs.min()))
        for _, freqs in map(subwords.shares, range(4))
    ]
    assert counts == [[1], [1] * 7, [1, 1, 2, 5, 5], [1]]


def plain_features(text):
    words = split(text)
    features = [("end",), *(("word", word) for word in words)]
    for padded in (f" {word} " for word in words):
        ngram_sizes = (3, 4, 5)
        features += [
            padded[i : i + n] for n in ngram_sizes for i in range(len(padded) - n + 1)
        ]
    trigrams = list(zip(words, words[1:], words[2:]))
    features += [
        ("again",) if trigram in trigrams[:i] else trigram
        for i, trigram in enumerate(trigrams)
    ]
    return Counter(features)


def test_hashed_feature_counts_match_unhashed_counts_across_texts():
    texts = [*(example(number)[0] for number in range(6)), "é😀 a é😀 a é😀", ""]
    subwords = SubwordFeatures.of(pa.array(texts), bucket_bits=48)
    unhashed = list(map(plain_features, texts))
    hashed = [
        Counter(dict(zip(buckets, np.rint(freqs * features.total()))))
        for features, (buckets, freqs) in zip(
            unhashed, map(subwords.shares, range(len(texts)))
        )
    ]

    def count_occurrence_patterns(bags):
        return Counter(
            tuple(bag[feature] for bag in bags) for feature in set().union(*bags)
        )

    assert count_occurrence_patterns(hashed) == count_occurrence_patterns(unhashed)


def mean_vector(weights, buckets, freqs):
    return sum(
        freq * weights[bucket].astype(float) for bucket, freq in zip(buckets, freqs)
    )


def softmax_probability(hidden, output_weights, label):
    exp_logits = [math.exp(sum(weights * hidden)) for weights in output_weights]
    return exp_logits[label] / sum(exp_logits)


def numerical_gradient(function, values, epsilon=1e-6):
    """Approximate the gradient using central finite differences."""
    steps = epsilon * np.eye(values.size).reshape(-1, *values.shape)
    differences = [function(values + step) - function(values - step) for step in steps]
    return np.reshape(differences, values.shape) / (2 * epsilon)


@pytest.mark.parametrize("label", [0, 1])
def test_sgd_step_matches_numerical_gradient_of_log_likelihood(label):
    initial_weights = np.random.default_rng(5).normal(size=(2**8 + 2, 4))
    features = SubwordFeatures.of(pa.array([random_text(3, 9)]), bucket_bits=8).shares(
        0
    )
    updated_model = QualityModel(initial_weights.copy())
    updated_model.learn(*features, label, rate=0.5)

    hidden = mean_vector(initial_weights, *features)
    output_weights = initial_weights[-2:]
    hidden_grad = numerical_gradient(
        lambda x: math.log(softmax_probability(x, output_weights, label)), hidden
    )
    output_grad = numerical_gradient(
        lambda x: math.log(softmax_probability(hidden, x, label)), output_weights
    )
    assert mean_vector(updated_model.weights, *features) - hidden == pytest.approx(
        hidden_grad / 2, 1e-4
    )
    damping = len(hidden) + sum(hidden**2)
    assert updated_model.weights[-2:] - output_weights == pytest.approx(
        output_grad / 2 / damping, 1e-4
    )


def test_score_matches_softmax_of_mean_embedding(spark, model):
    texts = [example(number)[0] for number in range(500, 506)] + [""]
    subwords = SubwordFeatures.of(pa.array(texts), model.bucket_bits)
    mean_embeddings = [
        mean_vector(model.weights, *subwords.shares(i)) for i in range(len(texts))
    ]
    expected = [
        softmax_probability(hidden, model.weights[-2:], label=1)
        for hidden in mean_embeddings
    ]
    rows = sort_by_id(score_quality(documents(spark, texts), model))
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-5)


def test_scoring_averages_same_features_as_training():
    subwords = SubwordFeatures.of(
        pa.array([random_text(1), "", "é " * 9, random_text(1)]), bucket_bits=10
    )
    values = np.random.default_rng(0).normal(size=2**10)
    expected = [
        freqs @ values[buckets] for buckets, freqs in map(subwords.shares, range(4))
    ]
    assert subwords.means(values) == pytest.approx(expected, abs=1e-6)


def test_classifies_unseen_texts_accurately(spark, model):
    texts, labels = zip(*map(example, range(1000, 1120)))
    rows = sort_by_id(score_quality(documents(spark, list(texts)), model))
    assert (
        np.mean([(row.score >= 0.5) == label for row, label in zip(rows, labels)])
        >= 0.97
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs_df = documents(
        spark,
        [None, "", " \n", random_text(1), random_text(1), random_text(2, 200_000)],
    )
    rows = sort_by_id(score_quality(with_clashing_columns(docs_df), model))
    scores = [row.score for row in rows]
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)
    assert_columns_preserved(rows[0], "score")


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert np.array_equal(
        QualityModel.load(spark, str(tmp_path / "model")).weights, model.weights
    )


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = train_quality_model(
        documents(spark, []), make_labels_df(spark, [], []), SMALL_TRAINING_CONFIG
    )
    assert score_quality(
        documents(spark, ["a"]), untrained_model
    ).first().score == pytest.approx(0.5, 0.05)
    assert score_quality(documents(spark, []), untrained_model).collect() == []
