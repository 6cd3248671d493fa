"""Zone display name history (SCD Type 2), for joining name-keyed and id-keyed reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.validity import has_fields
from gridtally.operators.readings import max_row_per_key_partitioned
from gridtally.operators.runs import find_runs
from gridtally.operators.timeline import block_window, assign_time_blocks
from gridtally.sources.warehouse import READINGS
from gridtally.storage.workspace import stage_to_parquet


def build_name_history(landed: DataFrame) -> DataFrame:
    """Return each zone's names with validity intervals. Reverting to a name starts a new version.

    A name can change with every reading, so versions are numbered within time blocks and the
    zone-wide window sorts only one row per block.
    """
    named_rows = landed.filter(has_fields("ts", "zone_id", "zone_name"))
    latest_names = max_row_per_key_partitioned(
        named_rows, ["zone_id", "ts"], ["landed_at", "zone_name"]
    )
    runs = find_runs(latest_names, ["zone_name"], hourly=False).withColumnRenamed(
        "start_ts", "ts"
    )
    versions = stage_to_parquet(assign_time_blocks(runs))

    zone_window = Window.partitionBy("zone_id").orderBy("block")
    block_offsets = (
        versions.groupBy("zone_id", "block")
        .agg(F.count("*").alias("n_versions"), F.min("ts").alias("first_ts"))
        .withColumn(
            "n_before", F.sum("n_versions").over(zone_window) - F.col("n_versions")
        )
        .withColumn("next_block_ts", F.lead("first_ts").over(zone_window))
    )
    return versions.join(block_offsets.hint("merge"), ["zone_id", "block"]).select(
        "zone_id",
        (F.col("n_before") + F.row_number().over(block_window()))
        .cast("int")
        .alias("version"),
        "zone_name",
        F.col("ts").alias("valid_from"),
        F.coalesce(F.lead("ts").over(block_window()), "next_block_ts").alias(
            "valid_to"
        ),
        F.col("length").alias("n_times"),
    )


def zone_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's name history, for joining name-keyed and id-keyed reports.

    Returns one row per zone and version. Each hour takes the name from its latest delivery, and
    gaps do not end a version. `valid_to` is the next version's start, or null for the current one.
    """
    return build_name_history(READINGS.read(spark, data_dir))
