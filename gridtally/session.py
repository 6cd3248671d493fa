"""SparkSession builder for the CLI and tests. The library itself works with any session."""

from pyspark.sql import SparkSession

from gridtally.storage.workspace import is_local

# Spark's default of 200 only adds overhead on a single machine.
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it is left to `spark-submit`."""
    builder = SparkSession.builder.appName("gridtally").config(
        map=_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark
