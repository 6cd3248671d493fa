"""Quality filtering with two fixed rules and an isolation forest (Liu et al., ICDM 2008).

Random splits on the rule statistics isolate an outlier in fewer steps than a typical document.
Training is unsupervised; labels are only used to select the tree size and the score threshold.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.text_statistics import (
    COUNT_NAMES,
    feature_matrix,
    compute_document_statistics,
)
from gridtally.llm.training import select_binary_labels
from gridtally.storage.workspace import stage_to_parquet

_THRESHOLD_STEPS = 4096
_HASH_RANGE = 2**40


@dataclass(frozen=True)
class IsolationTree:
    """An isolation tree stored as parallel arrays with one entry per node, root first.

    `lows` and `highs` are the per-feature bounds of the training rows at a node. Its child indices
    are `children` and `children + 1`. For a leaf, `children` is 0 and `further_splits` is the
    expected remaining path length.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    further_splits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> "IsolationTree":
        """Fit a tree on one or more points, limiting its depth to that of a balanced tree."""
        max_depth = math.ceil(math.log2(len(points)))
        queue, nodes = [(0, points)], []
        while len(nodes) < len(queue):
            depth, rows = queue[len(nodes)]
            lows, highs = rows.min(axis=0), rows.max(axis=0)
            splittable_features = np.flatnonzero(lows < highs)
            if depth == max_depth or not len(splittable_features):
                nodes.append(
                    (0, np.inf, 0, _average_path_length(len(rows)), lows, highs)
                )
                continue
            feature = rng.choice(splittable_features)
            threshold = np.float64(rng.uniform(lows[feature], highs[feature]))
            nodes.append((feature, threshold, len(queue), 0.0, lows, highs))
            is_above = rows[:, feature] > threshold
            queue += [(depth + 1, rows[~is_above]), (depth + 1, rows[is_above])]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length, as if it had been in the training sample.

        A point outside a node's bounds widens the range the split is drawn from, and a split in
        the gap isolates it. This keeps outliers too rare to be sampled from scoring like points
        on the boundary of the training data.
        """
        lengths = np.zeros(len(points))
        ones = np.ones(points.shape[1], points.dtype)
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        survival_prob = np.ones(len(points))
        while len(rows):
            is_split = self.children[nodes] > 0
            lengths[rows] += survival_prob * (is_split + self.further_splits[nodes])
            rows = rows[is_split]
            nodes = nodes[is_split]
            survival_prob = survival_prob[is_split]
            values = points.take(rows, axis=0)
            lows = self.lows.take(nodes, axis=0)
            highs = self.highs.take(nodes, axis=0)
            widths = np.maximum(highs, values) - np.minimum(lows, values)
            gap_fractions = (widths - (highs - lows)) / (widths + (widths == 0))
            survival_prob *= 1 - (gap_fractions @ ones) / ((widths > 0) @ ones)
            is_above = points[rows, self.features[nodes]] > self.thresholds[nodes]
            nodes = self.children[nodes] + is_above
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    """Trees with the same sample size, and the average path length used to normalize scores."""

    trees: Sequence[IsolationTree]
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, n_samples: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on `n_samples` random points, or on all points if there are fewer."""
        rng = np.random.default_rng(seed)
        n_samples = min(n_samples, len(points))
        if n_samples < 2:
            return cls([], 0.0)
        samples = (rng.choice(points, n_samples, replace=False) for _ in range(n_trees))
        trees = [
            IsolationTree.grow(sample.astype(np.float32), rng) for sample in samples
        ]
        return cls(trees, _average_path_length(n_samples))

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return a score per point: near 1 for outliers, about 0.5 or less for inliers."""
        if not self.trees:
            return np.full(len(points), 0.5)
        points = points.astype(np.float32)
        total_lengths = sum(tree.path_lengths(points) for tree in self.trees)
        return 2 ** (-total_lengths / len(self.trees) / self.usual_length)

    def score(self, features: Column | str) -> Column:
        """Apply `anomaly_scores` to a `features` column produced by `text_statistics`."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.anomaly_scores(feature_matrix(batch)))

        return F.arrow_udf(score_batch, "double")(features)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    n_trees: int = 256,
    tree_sizes: Sequence[int] = (32, 256, 4096),
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, the five `COUNT_NAMES`, `base_failed`, `kept` and `anomaly_score`.

    A text fails the base rules if it has fewer than `min_words` words (including null and empty
    texts) or more than `max_repeat_percent` of its words in repeated windows. Other texts are kept
    if their score is at most the result of `calibrate_threshold`, returned as `threshold`.

    One forest is fitted for each of `tree_sizes` (rows per tree), and the first with the fewest
    errors on all labelled rows is used. Small trees stop a large cluster of similar low-quality
    texts from scoring as inliers; large trees separate rare bad texts from rare good ones.
    Training rows are sampled from the distinct feature vectors of all texts that pass the base
    rules, so duplicates cannot dominate a tree.

    Identical texts get identical results. Duplicate rows and rows with a null id are preserved,
    and texts are never truncated. Null labels and other columns are ignored. Empty input returns
    no rows.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats_df = compute_document_statistics(docs, id_col, text_col).withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )
    passed_df = stats_df.filter("NOT base_failed").select("id", "features")
    points = _sample_distinct_points(passed_df, n_trees * max(tree_sizes), seed)
    sample_sizes = dict.fromkeys(min(size, len(points)) for size in tree_sizes)
    forests = [
        IsolationForest.grow(points, n_trees, size, seed) for size in sample_sizes
    ]

    labelled_df = passed_df.join(select_binary_labels(labels, id_col, label_col), "id")
    score, threshold = _select_best_score(
        labelled_df, [forest.score("features") for forest in forests]
    )
    return stats_df.withColumn("anomaly_score", score).select(
        F.col("id").alias(id_col),
        *COUNT_NAMES,
        "base_failed",
        (~F.col("base_failed") & (F.col("anomaly_score") <= threshold)).alias("kept"),
        "anomaly_score",
        F.lit(threshold).alias("threshold"),
    )


def calibrate_threshold(labelled_df: DataFrame) -> float:
    """Return the inclusive upper bound on `score` that minimizes errors against `label`.

    Label 1 marks a good text. Ties resolve to the middle threshold. Empty input returns 1, which
    keeps everything.
    """
    score_bin = F.ceil(F.col("score") * _THRESHOLD_STEPS)
    counts = np.zeros((2, _THRESHOLD_STEPS + 1))
    for label, bin_index, count in (
        labelled_df.groupBy("label", score_bin).count().collect()
    ):
        counts[label, bin_index] = count
    if not counts.any():
        return 1.0
    false_positives, true_positives = counts.cumsum(axis=1)
    errors = false_positives + true_positives[-1] - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)


def _sample_distinct_points(
    stats_df: DataFrame, n_points: int, seed: int
) -> np.ndarray:
    """Hash-sample about `n_points` distinct `features` (all if fewer), ordered by hash."""
    distinct_df = stage_to_parquet(stats_df.select("features").distinct())
    hashed_df = distinct_df.withColumn("hash", F.xxhash64(F.lit(seed), "features"))
    fraction = n_points / max(distinct_df.count(), 1)
    sample = hashed_df.filter(
        F.pmod("hash", F.lit(_HASH_RANGE)) < fraction * _HASH_RANGE
    ).toArrow()
    return feature_matrix(sample.sort_by("hash")["features"].combine_chunks())


def _select_best_score(
    labelled_df: DataFrame, scores: Sequence[Column]
) -> tuple[Column, float]:
    """Return the first score column with the fewest misclassified rows, and its threshold."""
    scored_df = stage_to_parquet(
        labelled_df.select(F.array(*scores).alias("scores"), "label")
    )
    results = []
    for index in range(len(scores)):
        eval_df = scored_df.select(F.col("scores")[index].alias("score"), "label")
        threshold = calibrate_threshold(eval_df)
        n_errors = eval_df.filter(
            (F.col("score") <= threshold) != (F.col("label") == 1)
        ).count()
        results.append((n_errors, index, threshold))
    _, index, threshold = min(results)
    return scores[index], threshold


@cache
def _average_path_length(n_rows: int) -> float:
    """Return the average number of splits needed to isolate one of `n_rows` points."""
    return 2 * sum(1 / rank for rank in range(2, n_rows + 1))
