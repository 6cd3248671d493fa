import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridtally.llm.quality_classifier import (
    FourierMap,
    isotonic_regression,
    compute_normal_equations,
    score_quality,
)
from gridtally.llm.quality_rules import (
    IsolationForest,
    apply_quality_rules,
    calibrate_threshold,
)
from gridtally.llm.queries import quality_scores, quality_verdicts
from gridtally.llm.text_statistics import COUNT_NAMES, FEATURE_NAMES
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    index_by_doc_id,
    make_df,
    records,
    split_words,
)

EDGE_CASE_LABELS = [
    (20, 1, 0),
    (20, 1, 0),
    (21, None, None),
    (None, 0, 0),
    (404, 0, 0),
    (3, 7, 7),
]


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_rule_counts_match_reference_and_forest_rejects_remaining_low_quality_docs(
    spark, tmp_path
):
    rows = [
        *corpus.sample_rows(),
        *((-1 - n, text) for n, text in enumerate(corpus.EDGE_CASE_TEXTS)),
    ]
    labels = corpus.sample_rows("labels")
    corpus_dir = corpus.write_corpus(tmp_path, documents=rows, labels=labels[::2])

    verdicts = index_by_doc_id(quality_verdicts(spark, corpus_dir))

    assert len(verdicts) == len(rows)
    for doc_id, text in rows:
        row, counts = verdicts[doc_id], reference_quality_counts(text)
        assert tuple(row[name] for name in COUNT_NAMES) == counts
        assert row["base_failed"] == (
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    held_out = [(label, verdicts[doc_id]) for doc_id, label, _ in labels[1::2]]
    confusion_matrix = Counter(
        (label, row["kept"]) for label, row in held_out if not row["base_failed"]
    )
    assert (
        confusion_matrix[0, False] >= 10
        and confusion_matrix[0, True] + confusion_matrix[1, False] <= 3
    )


def test_base_rules_require_ten_words_and_at_most_20_percent_repetition(spark):
    template = "a b c d e {} a b c d e"
    texts = [corpus.make_text(1, 9), corpus.make_text(1, 10)]
    texts += [
        template.format(corpus.make_text(1, 39)),
        template.format(corpus.make_text(1, 40)),
    ]

    result_df = apply_quality_rules(
        make_df(spark, [*enumerate(texts)]), make_df(spark, [], "labels")
    )

    assert {n: row["kept"] for n, row in index_by_doc_id(result_df).items()} == {
        0: 0,
        1: 1,
        2: 0,
        3: 1,
    }


def test_outlier_has_highest_anomaly_score():
    points = np.random.default_rng(0).normal(size=(200, 3))
    points[0] = 12

    scores = IsolationForest.grow(points, 100, 200, seed=0).anomaly_scores(points)

    assert scores.argmax() == 0 and scores[0] > 0.8 and np.median(scores) < 0.5


def test_out_of_distribution_points_score_higher_than_training_points():
    points = np.random.default_rng(0).random((500, 3)) * [1, 1, 0]
    forest = IsolationForest.grow(points, 100, 256, seed=0)

    outlier_scores = forest.anomaly_scores(np.array([[0.5, 0.5, 1], [0.5, 30, 0]]))

    assert outlier_scores.min() > forest.anomaly_scores(points).max()


@pytest.mark.parametrize(("n_junk", "n_copies"), [(50, 0), (10, 0), (10, 20_000)])
def test_rejects_rare_junk_despite_large_duplicate_group(spark, n_junk, n_copies):
    # The corrupted texts are synthetic test data.
    texts = [corpus.make_text(n, 20 + n % 400) for n in range(10_000)]
    texts = [text.replace(" ", ", ", n % 3) for n, text in enumerate(texts)]
    texts[:n_junk] = [
        corpus.make_text(n, 200 + n).replace("a", "#") for n in range(n_junk)
    ]
    docs_df = make_df(spark, [*enumerate(texts + texts[:1] * n_copies)])
    labels_df = make_df(
        spark, [(n, int(n >= n_junk), 0) for n in range(0, len(texts), 2)], "labels"
    )

    rejected_ids = set(
        index_by_doc_id(
            apply_quality_rules(docs_df, labels_df).filter(
                "NOT kept AND NOT base_failed"
            )
        )
    )

    junk_ids = {*range(n_junk), *range(len(texts), len(texts) + n_copies)}
    assert len(junk_ids - rejected_ids) == 0 and len(rejected_ids - junk_ids) <= 3


def test_calibrated_threshold_is_midpoint_of_minimum_error_range(spark):
    rows = [(0.25, 1), (0.3, 0), (0.4, 1), (0.5, 1), (0.75, 0), (0.8, 0)]

    assert (
        calibrate_threshold(spark.createDataFrame(rows, "score double, label int"))
        == 0.625
    )


@pytest.mark.parametrize("judge", [apply_quality_rules, score_quality])
@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, *INVALID_KEY_ROWS]], ids=["empty", "odd"]
)
def test_scores_every_edge_case_row(spark, judge, rows):
    actual = records(
        judge(make_df(spark, rows), make_df(spark, EDGE_CASE_LABELS, "labels"))
    )

    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert row["score"] == 1 if "score" in row else 0 < row["anomaly_score"] <= 1


def test_classifier_is_accurate_on_held_out_set_without_label_leakage(spark, tmp_path):
    labels = corpus.sample_rows("labels")
    held_out = {
        n: label for n, label, _ in labels if zlib.crc32(str(n).encode()) % 3 == 1
    }
    flipped_labels = [
        (n, 1 - label if n in held_out else label, 0) for n, label, _ in labels
    ]
    corpus_dir = corpus.write_corpus(
        tmp_path, documents=corpus.sample_rows(), labels=flipped_labels
    )

    scores, baseline = (
        index_by_doc_id(quality_scores(spark, path))
        for path in (corpus_dir, corpus.sample_dir())
    )

    assert (
        np.mean([scores[n]["predicted"] == label for n, label in held_out.items()])
        > 0.97
    )
    assert {n for n, _, _ in labels if scores[n]["held_out"]} == set(held_out)
    assert all(0 <= row["score"] <= 1 for row in scores.values())
    assert all(abs(scores[n]["score"] - baseline[n]["score"]) < 1e-6 for n in baseline)


def test_classifier_returns_neutral_score_without_labels(spark):
    scores_df = score_quality(
        make_df(spark, INVALID_KEY_ROWS), make_df(spark, [], "labels")
    )

    assert {row["score"] for row in records(scores_df)} == {0.5}


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 2))
    length_scales = np.array([1.0, 3.0])
    squared_distances = (((points[:, None] - points[None]) / length_scales) ** 2).sum(
        axis=2
    )

    features = FourierMap.draw(length_scales, 5000, seed=0)(points)

    assert np.abs(features @ features.T - np.exp(-squared_distances / 2)).max() < 0.04


def test_normal_equations_aggregate_across_partitions(spark):
    points = np.random.default_rng(2).random((50, len(FEATURE_NAMES)))
    labels = np.arange(50) % 2
    feature_map = FourierMap.draw(np.ones(len(FEATURE_NAMES)), 4, seed=0)
    rows = list(zip(points.tolist(), labels.tolist(), strict=True))
    train_df = spark.createDataFrame(
        rows, "features array<double>, label int"
    ).repartition(5)

    gram, moments = compute_normal_equations(train_df, feature_map)

    assert np.allclose(gram, feature_map(points).T @ feature_map(points))
    assert np.allclose(moments, feature_map(points).T @ labels)


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=9)
)
def test_isotonic_regression_matches_max_min_formula(bins):
    totals, counts = np.array(bins, dtype=float).T

    def compute_min_mean(start, i):
        ends = range(i + 1, len(bins) + 1)
        return min(totals[start:end].sum() / counts[start:end].sum() for end in ends)

    expected = [
        max(compute_min_mean(start, i) for start in range(i + 1))
        for i in range(len(bins))
    ]
    assert np.allclose(isotonic_regression(totals, counts), expected)
