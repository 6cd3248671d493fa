"""Incremental refresh of annual zone statistics from new deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import timestamp_literal
from gridtally.operators import stats
from gridtally.operators.readings import max_row_per_key, filter_valid_readings
from gridtally.operators.skew import broadcast_if_small
from gridtally.sources.warehouse import READINGS
from gridtally.storage.table import Table
from gridtally.storage.workspace import materialize, run_folder

_GROUP_KEYS = ["year", "zone_id"]
_DELIVERY_KEYS = ["file_path", "landed_at"]


class AnnualVersions:
    """A log at `path` of every published version of each zone's annual statistics.

    A delivery is identified by its file path and landing time. Deliveries are batched into loads,
    one per calendar year of `landed_at`. A load's versions and its delivery manifest are committed
    atomically, so each delivery is processed exactly once, even with late arrivals or interrupted
    runs. The latest load stays open and also receives late deliveries stamped with an earlier year,
    because the versions of closed loads have already been published.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path, partition_by=["kind"])

    def applied_loads(self) -> list[int]:
        """Return the load years that have been merged."""
        return self._table.progress().get("loads", [])

    def refresh(self, landed: DataFrame) -> None:
        """Merge new deliveries one load at a time, reading only the keys of processed ones."""
        deliveries = landed.select(*_DELIVERY_KEYS).distinct()
        if self._table.exists():
            deliveries = deliveries.join(
                self._stored("delivery"), _DELIVERY_KEYS, "left_anti"
            )
        load_year = F.greatest(
            F.year("landed_at"), F.lit(max(self.applied_loads(), default=None))
        )
        deliveries = materialize(deliveries.withColumn("load_year", load_year))
        # Safe to collect: one row per calendar year.
        load_starts = dict(
            deliveries.groupBy("load_year").agg(F.min("landed_at")).collect()
        )
        if self._table.exists():
            if not load_starts:
                return
            recent = landed.filter(
                F.col("landed_at") >= timestamp_literal(min(load_starts.values()))
            )
            landed = recent.join(
                broadcast_if_small(deliveries), _DELIVERY_KEYS, "left_semi"
            )

        keys = load_year.alias("load_year"), F.year("ts").alias("year"), "zone_id"
        new_partials = materialize(
            stats.compute_partials(filter_valid_readings(landed, "zone_id"), *keys)
        )
        for year in sorted(load_starts):
            in_load = F.col("load_year") == year
            self._commit(
                new_partials.filter(in_load), deliveries.filter(in_load), {year}
            )
        if not self._table.exists():
            self._commit(new_partials, deliveries, set())

    def versions(self) -> DataFrame:
        """Return the new row count and cumulative statistics for each load, year and zone."""
        keys = ["load_year", *_GROUP_KEYS]
        latest = self._newest(keys, n_new=F.sum("n_new"))
        return stats.finalize_partials(
            latest.select(*keys, "n_new", *stats.PARTIAL_MERGE_FUNCTIONS)
        )

    def _commit(
        self, load_partials: DataFrame, deliveries: DataFrame, load_years: set[int]
    ) -> None:
        versions = self._next_versions(load_partials).withColumn(
            "kind", F.lit("version")
        )
        manifest = deliveries.withColumn("kind", F.lit("delivery"))
        log_rows = versions.unionByName(manifest, allowMissingColumns=True)
        self._table.add(log_rows, loads=sorted({*self.applied_loads(), *load_years}))

    def _stored(self, kind: str) -> DataFrame:
        return self._table.read().filter(F.col("kind") == kind)

    def _newest(self, keys: list[str], **extra_aggs: Column) -> DataFrame:
        """Return the latest version per key.

        Relies on a partial's first field being its row count, which increases with every version.
        """
        return max_row_per_key(
            self._stored("version"),
            keys,
            list(stats.PARTIAL_MERGE_FUNCTIONS),
            **extra_aggs
        )

    def _next_versions(self, load_partials: DataFrame) -> DataFrame:
        partials = load_partials.selectExpr(
            *_GROUP_KEYS, "load_year", "n_rows AS n_new", *stats.PARTIAL_MERGE_FUNCTIONS
        )
        if not self._table.exists():
            return partials
        return (
            partials.unionByName(self._newest(_GROUP_KEYS), allowMissingColumns=True)
            .groupBy(*_GROUP_KEYS)
            .agg(
                *stats.merge_aggregates(
                    {
                        "load_year": "max",
                        "n_new": "sum",
                        **stats.PARTIAL_MERGE_FUNCTIONS,
                    }
                )
            )
            .filter("n_new > 0")
        )


def incremental_annual_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the annual zone statistics and return every published version.

    Returns one row per load (landing year) and affected year and zone, with the new row count and
    cumulative statistics. A rerun in the same directory merges only new deliveries.
    """
    version_log = AnnualVersions(
        spark, output_dir or run_folder(spark, "annual-versions")
    )
    version_log.refresh(READINGS.read(spark, data_dir))
    return version_log.versions()
