"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate the Gaussian kernel with a dot
product. The normal equations then have a fixed size and can be summed across partitions, so
training uses every labelled row without collecting any to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import to_list_array
from gridtally.llm.text_statistics import (
    FEATURE_NAMES,
    feature_matrix,
    compute_document_statistics,
)
from gridtally.llm.training import select_binary_labels
from gridtally.storage.workspace import stage_to_parquet

# Calibration bin width. Ridge scores target 0 and 1, and are clipped to [-1, 2] before binning.
_BIN_WIDTH = 1 / 512


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose dot products approximate exp(-|x - y|^2 / 2) for scaled x, y."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_frequencies: int, seed: int
    ) -> "FourierMap":
        """Sample a feature map with one sine and one cosine feature per frequency."""
        normal = np.random.default_rng(seed).normal(
            size=(len(length_scales), n_frequencies)
        )
        return cls(normal / length_scales[:, None])

    @property
    def size(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1]

    def __call__(self, points: np.ndarray) -> np.ndarray:
        angles = points @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * np.sqrt(2 / self.size)


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression on Fourier features, with an isotonic probability calibration curve."""

    lift: FourierMap
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, features: Column | str) -> Column:
        """Predict the probability that a text is high quality from its `text_statistics` features."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(self.lift(feature_matrix(batch)) @ self.weights, *self.curve)
            )

        return F.arrow_udf(score_batch, "double")(features)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    **settings: float,
) -> DataFrame:
    """Train a model with `fit_quality_model` and `settings`, and return each row's id and `score`.

    The score depends only on the full text; null texts are scored as empty. Duplicate rows and rows
    with a null id are each returned, other columns are ignored, and empty input returns no rows.
    Labels other than 0 and 1, or without a matching document, are ignored. If no labels remain,
    every score is 0.5; if only one class remains, every score equals that class.
    """
    doc_stats = compute_document_statistics(docs, id_col, text_col)
    model = fit_quality_model(
        doc_stats, select_binary_labels(labels, id_col, label_col), **settings
    )
    return doc_stats.select(
        F.col("id").alias(id_col), model.score("features").alias("score")
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    n_frequencies: int = 96,
    bandwidth: float = 4.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train on the output of `compute_document_statistics` joined with `labels` (`id`, `label`).

    `bandwidth` is the kernel width, in standard deviations of each statistic over all documents.
    """
    stddevs = doc_stats.select(
        [F.stddev_pop(F.col("features")[i]) for i in range(len(FEATURE_NAMES))]
    )
    # Round so that floating-point summation order across partitions does not affect the model.
    length_scales = (
        np.array([round(stddev or 0, 6) or 1 for stddev in stddevs.first()]) * bandwidth
    )
    feature_map = FourierMap.draw(length_scales, n_frequencies, seed)

    examples = stage_to_parquet(
        doc_stats.join(labels, "id").select("features", "label")
    )
    gram, moments = compute_normal_equations(examples, feature_map)
    inverse = np.linalg.inv(gram + ridge * np.eye(feature_map.size))
    weights = inverse @ moments
    return QualityModel(
        feature_map,
        weights,
        _fit_calibration_curve(examples, feature_map, weights, inverse),
    )


def compute_normal_equations(
    examples: DataFrame, feature_map: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z^T Z and Z^T y, where Z is the Fourier-mapped `features` and y is the `label`."""
    size = feature_map.size + 1
    upper_indices = np.triu_indices(size)

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [feature_map(feature_matrix(batch["features"])), batch["label"]]
            )
            gram += augmented.T @ augmented
        yield pa.record_batch(
            {"cells": to_list_array(gram[upper_indices], [len(upper_indices[0])])}
        )

    cells = examples.mapInArrow(compute_partition_gram, "cells array<double>").select(
        F.posexplode("cells")
    )
    sums = cells.groupBy("pos").agg(F.sum("col").alias("total")).toArrow()
    rows, columns = (index[sums["pos"].to_numpy()] for index in upper_indices)
    gram = np.zeros((size, size))
    gram[rows, columns] = gram[columns, rows] = sums["total"].to_numpy()
    return gram[:-1, :-1], gram[:-1, -1]


def isotonic_regression(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to `totals / counts` with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array(
        [total / count for total, count, width in pools for _ in range(int(width))]
    )


def _fit_calibration_curve(
    examples: DataFrame,
    feature_map: FourierMap,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve on leave-one-out scores.

    Ridge regression gives these scores in closed form, so no holdout set is needed.
    """

    def score_leave_one_out(features: pa.Array, labels: pa.Array) -> pa.Array:
        fourier_features = feature_map(feature_matrix(features))
        leverage = ((fourier_features @ inverse) * fourier_features).sum(axis=1)
        return pa.array(
            (fourier_features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        )

    score = F.arrow_udf(score_leave_one_out, "double")("features", "label")
    midpoint = (
        F.round(F.least(F.greatest(score, F.lit(-1)), F.lit(2)) / _BIN_WIDTH)
        * _BIN_WIDTH
    )
    binned = examples.select(midpoint.alias("middle"), "label").groupBy("middle")
    bins = sorted(binned.agg(F.sum("label"), F.count("*")).collect()) or [(0, 1, 2)]
    midpoints, positive_counts, counts = np.array(bins, dtype=float).T
    return midpoints, isotonic_regression(positive_counts, counts)
