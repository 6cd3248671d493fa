"""Deterministic stratified sampling of the readings, with sampling weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.ranking import top_k
from gridtally.operators.readings import current_readings
from gridtally.sources.warehouse import READINGS

_STRATUM_KEYS = ["zone_id", "year"]


def sample_zone_years(
    series: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` readings per zone and year; weights sum to the stratum size.

    Selects the readings with the smallest hashes, so the sample is unaffected by row order or task
    retries.
    """
    hashed = series.withColumns(
        {"year": F.year("ts"), "lot": F.xxhash64(F.lit(seed), "zone_id", "ts")}
    )
    # Counting a column rather than rows lets both branches reuse the shuffle that builds `series`.
    stratum_sizes = hashed.groupBy(*_STRATUM_KEYS).agg(
        F.count("ci_direct").alias("n_readings")
    )
    sampled = top_k(hashed, _STRATUM_KEYS, ["lot", "ts"], sample_size)
    return sampled.join(stratum_sizes, _STRATUM_KEYS).selectExpr(
        *_STRATUM_KEYS,
        "position AS draw",
        "n_readings",
        f"n_readings / least(n_readings, {sample_size:d}) AS weight",
        "ts",
        "ci_direct",
        "cfe_pct",
    )


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 current readings per zone and year, for quick exploration.

    Sampling is uniform within each zone and year, and `weight` is the number of readings a row
    represents. Reruns return the same rows.
    """
    return sample_zone_years(current_readings(READINGS.read(spark, data_dir)))
