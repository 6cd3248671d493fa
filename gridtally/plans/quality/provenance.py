"""Data provenance: the share of estimated readings per data source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.parsing import parse_flag
from gridtally.functions.validity import filled_or_null
from gridtally.sources.warehouse import READINGS

NO_SOURCE = "(none)"

_FLAG_COUNTS = {
    "n_estimated": "flag",
    "n_measured": "NOT flag",
    "n_unknown": "flag IS NULL",
}


def compute_estimated_shares(readings: DataFrame) -> DataFrame:
    """Count estimated and measured rows per source and year, with the top estimation method.

    Rows are pre-aggregated so that long source lists are split once per group, not once per row.
    """
    grouped_counts = (
        readings.dropna(subset="ts")
        .groupBy(
            "data_source",
            F.year("ts").alias("year"),
            "data_estimated",
            "estimation_method",
        )
        .count()
    )
    tokens = F.transform(F.split("data_source", ";"), lambda token: F.trim(token))
    sources = F.array_distinct(F.array_remove(tokens, ""))
    method = F.when(F.col("flag"), filled_or_null("estimation_method")).alias("method")
    counts = (
        F.expr(f"sum(IF({cond}, count, 0)) AS {name}")
        for name, cond in _FLAG_COUNTS.items()
    )
    by_method = (
        grouped_counts.withColumn("flag", parse_flag("data_estimated"))
        .withColumn("source", F.explode_outer(sources))
        .fillna(NO_SOURCE, "source")
        .groupBy("source", "year", method)
        .agg(*counts)
    )
    method_sort_key = F.when(
        F.isnotnull("method"), F.struct(-F.col("n_estimated"), "method")
    )
    return by_method.groupBy("source", "year").agg(
        *(F.sum(name).alias(name) for name in _FLAG_COUNTS),
        F.expr(
            "try_divide(sum(n_estimated), sum(n_estimated + n_measured)) AS estimated_share"
        ),
        F.min_by("method", method_sort_key).alias("top_method"),
    )


def estimated_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of readings that are estimated rather than measured, per source and year.

    A row counts once for each source listed in `data_source`, or under `(none)`. Rows with an
    unparseable flag are counted separately and excluded from the share.
    """
    return compute_estimated_shares(READINGS.read(spark, data_dir))
