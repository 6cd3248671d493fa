"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gridtally.storage.filesystem import Folder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(_SHARED_FOLDER_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gridtally-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a run under the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute an aggregate once and truncate its lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `rows` and collect count or sum metrics in the same pass."""
    observation = Observation()
    metric_cols = (expr.alias(name) for name, expr in metrics.items())
    materialized = materialize(rows.observe(observation, *metric_cols))
    return materialized, {name: value or 0 for name, value in observation.get.items()}


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, for results about as large as the input.

    Parquet lets downstream steps use column pruning and predicate pushdown. The files are written
    to a new directory that is deleted on application exit.
    """
    spark = rows.sparkSession
    checkpoint_dir = Folder(spark, shared_folder(spark))
    scratch_name = checkpoint_dir.scratch()
    rows.write.parquet(checkpoint_dir.child(f"{scratch_name}/rows"))
    return spark.read.schema(rows.schema).parquet(
        checkpoint_dir.pattern(f"{scratch_name}/rows")
    )
