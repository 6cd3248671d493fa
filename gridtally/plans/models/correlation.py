"""Find groups of zones with correlated monthly carbon intensity within each grid area.

Link counts are exact, but zone pairs are never materialized as rows. Zones are sorted by their
observed months and random projection signature, then split into blocks of bounded size. A
conservative bound prunes block pairs that cannot be linked, and each remaining pair is correlated
by matrix multiplication. This emits one row per zone with its link count and a representative of
its component. The reduced edge set has the same connected components as the full graph.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import month_index
from gridtally.operators.components import connected_components
from gridtally.operators.ranking import with_row_number
from gridtally.operators.readings import filter_valid_readings, join_country_lookup
from gridtally.operators.skew import join_aggregate, spread
from gridtally.sources.warehouse import COUNTRIES, READINGS
from gridtally.storage.workspace import materialize

MIN_SHARED_MONTHS = 6
MIN_CORRELATION = 0.8
MIN_SPAN = 1e-6
BLOCK_SIZE = 1024
# Number of random hyperplanes in the signature that approximates a series' direction.
N_PLANES = 12

_ZONE = ["grid_area", "zone_id"]
_BLOCK = ["grid_area", "block"]
_BLOCK_PAIR = ["grid_area", "low", "high"]


def find_correlated_groups(
    readings: DataFrame, countries: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the link count, group id and group size for each grid area and zone."""
    monthly_series = materialize(
        join_country_lookup(filter_valid_readings(readings, "zone_id"), countries)
        .groupBy(*_ZONE, month_index("ts").alias("month"))
        .agg(F.avg("ci_direct").alias("mean"))
        .groupBy(*_ZONE)
        .agg(
            F.expr("sort_array(collect_list(struct(month, mean))) AS series"),
            F.avg("mean"),
        )
        .toDF(*_ZONE, "series", "level")
        .select(*_ZONE, "series.month", "series.mean", _projection_signature())
        .toDF(*_ZONE, "months", "means", "direction")
    )
    zones = with_row_number(
        monthly_series, "grid_area", "months", "direction", "zone_id"
    ).select(*_ZONE, "months", "means", F.expr(f"row_no div {block_size:d} AS block"))
    block_id = F.explode(F.array_distinct(F.array("low", "high")))
    edges = materialize(
        zones.join(
            find_candidate_block_pairs(zones).withColumn("block", block_id), _BLOCK
        )
        .transform(spread, *_BLOCK_PAIR)
        .groupBy(*_BLOCK_PAIR)
        .applyInPandas(
            _link_block_pair,
            "grid_area string, zone_id string, n_links long, other string",
        )
    )
    roots = connected_components(
        edges.withColumnRenamed("zone_id", "node"), "grid_area"
    )
    members = (
        edges.groupBy(*_ZONE)
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots.withColumnRenamed("node", "zone_id"), _ZONE, "left")
        .withColumn("root", F.coalesce("root", "zone_id"))
    )
    group_keys = ["grid_area", "root"]
    return join_aggregate(
        members, roots.groupBy(*group_keys).count(), group_keys, "left"
    ).selectExpr(
        *_ZONE, "n_links", "root AS group_id", "coalesce(count, 0) + 1 AS group_size"
    )


def find_candidate_block_pairs(zones: DataFrame) -> DataFrame:
    """Return the candidate block pairs (`low`, `high`) per `grid_area`, including all self-pairs.

    Distinct blocks must share enough months. If all their zones cover identical months, correlation
    is the cosine similarity of the centred series, so their bounding cones must also be close.
    """
    schema = "grid_area string, block long, months array<int>, axis array<double>, radius double"
    cones = materialize(
        spread(zones, *_BLOCK)
        .groupBy(*_BLOCK)
        .applyInPandas(_compute_bounding_cone, schema)
    )
    cosine = "reduce(zip_with(low.axis, high.axis, (x, y) -> x * y), 0D, (sum, xy) -> sum + xy)"
    angular_gap = f"acos(greatest(-1, least(1, {cosine}))) - low.radius - high.radius"
    is_candidate = f"""size(array_intersect(low.months, high.months)) >= {MIN_SHARED_MONTHS}
        AND (low.months != high.months OR {angular_gap} <= acos({MIN_CORRELATION}) + 1e-4)"""
    return (
        cones.alias("low")
        .join(cones.alias("high"), "grid_area")
        .where(f"low.block = high.block OR (low.block < high.block AND {is_candidate})")
        .selectExpr("grid_area", "low.block AS low", "high.block AS high")
    )


def _projection_signature() -> Column:
    projection_term = "(point.mean - level) * sign(xxhash64(point.month, plane))"
    signature_bit = f"reduce(series, 0D, (sum, point) -> sum + {projection_term}) > 0"
    return F.expr(f"transform(sequence(1, {N_PLANES}), plane -> {signature_bit})")


def _as_matrix(zones: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct months and a zone-by-month matrix of means; NaN marks a missing month."""
    months, column_indices = np.unique(
        np.concatenate(zones["months"]), return_inverse=True
    )
    means = np.full((len(zones), len(months)), np.nan)
    means[zones.index.repeat(zones["months"].map(len)), column_indices] = (
        np.concatenate(zones["means"])
    )
    return months, means


def _compute_bounding_cone(zones: pd.DataFrame) -> pd.DataFrame:
    """Return a block's months and the bounding cone of its centred series.

    The cone covers all directions (radius pi) if any series is constant or has missing months.
    """
    months, means = _as_matrix(zones)
    with np.errstate(all="ignore"):
        centred = means - means.mean(axis=1, keepdims=True)
        unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
        axis = unit_vectors.sum(axis=0) / np.linalg.norm(unit_vectors.sum(axis=0))
        radius = np.nan_to_num(
            np.arccos((unit_vectors @ axis).clip(-1, 1)).max(), nan=np.pi
        )
    return zones[_BLOCK][:1].assign(
        months=[months], axis=[np.nan_to_num(axis)], radius=radius
    )


def _link_block_pair(zones: pd.DataFrame) -> pd.DataFrame:
    """Link correlated zones across two blocks, or within a single block for a self-pair."""
    zones = zones.sort_values("zone_id", ignore_index=True)
    _, means = _as_matrix(zones)
    left, right = (
        np.flatnonzero(zones["block"] == zones[side]) for side in ("low", "high")
    )
    adjacency = np.zeros((len(zones), len(zones)), dtype=bool)
    adjacency[np.ix_(left, right)] = _build_adjacency_matrix(means[left], means[right])
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    root_ids = zones["zone_id"].to_numpy()[_label_connected_components(adjacency)]
    return zones[_ZONE].assign(n_links=adjacency.sum(axis=1), other=root_ids)


def _build_adjacency_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the adjacency matrix between rows of `left` and `right`; NaN marks a missing month."""
    has_x, has_y = (np.isfinite(side).astype(float) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, 1, keepdims=True))
        for side in (left, right)
    )
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / n
        sum_sq_dev_y = sum_sq_y - sum_y**2 / n
        correlation = (x @ y.T - sum_x * sum_y / n) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )

    has_variation = (
        np.nanmax(side, 1) - np.nanmin(side, 1) >= MIN_SPAN for side in (left, right)
    )
    is_candidate = (n >= MIN_SHARED_MONTHS) & np.outer(*has_variation)
    # Sums of squares suffer catastrophic cancellation if a series is nearly constant over the shared
    # months. Recompute those pairs, and any near the threshold, from their shared months only.
    is_stable = np.abs(correlation - MIN_CORRELATION) > 1e-6
    for sum_sq_dev, sum_sq in ((sum_sq_dev_x, sum_sq_x), (sum_sq_dev_y, sum_sq_y)):
        is_stable &= sum_sq_dev > 1e-6 * sum_sq + n * MIN_SPAN**2
    adjacency = is_candidate & (correlation >= MIN_CORRELATION)
    needs_recompute = is_candidate & ~is_stable
    for row in np.flatnonzero(needs_recompute.any(axis=1)):
        adjacency[row, needs_recompute[row]] = _compute_exact_links(
            left[row], right[needs_recompute[row]]
        )
    return adjacency


def _compute_exact_links(series: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    is_shared = np.isfinite(series) & np.isfinite(candidates)
    masked_series = [np.where(is_shared, side, np.nan) for side in (series, candidates)]
    spans = [np.nanmax(side, 1) - np.nanmin(side, 1) for side in masked_series]
    x, y = (
        np.nan_to_num(side - np.nanmean(side, 1, keepdims=True))
        for side in masked_series
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))
    return (np.minimum(*spans) >= MIN_SPAN) & (correlation >= MIN_CORRELATION)


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, using breadth-first search."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def correlated_zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated zones in each grid area, such as those sharing power plants or weather.

    Two zones are linked if their monthly carbon means have a correlation of at least 0.8 over six
    or more shared months. Each group is a connected component, identified by its smallest zone id.
    """
    return find_correlated_groups(
        READINGS.read(spark, data_dir), COUNTRIES.read(spark, data_dir)
    )
