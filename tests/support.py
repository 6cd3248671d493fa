"""Helpers for building test data and comparing results."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gridtally.queries import QUERIES
from gridtally.schema import STANDARD_HEADER
from gridtally.sources.warehouse import READINGS, TABLES, WarehouseTable
from gridtally.specification import with_shared_views

START = datetime(2023, 1, 1)


def at(hours: float) -> datetime:
    """Return `START` offset by the given number of hours."""
    return START + timedelta(hours=hours)


def make_reading(ts=START, ci_direct=100.0, cfe_pct=50.0, **overrides) -> dict:
    """Build a valid row for any of the typed tables, with optional field overrides."""
    return {
        "ts": ts,
        "country": "Ardia",
        "zone_name": "North",
        "zone_id": "IT-N",
        "ci_direct": ci_direct,
        "ci_lifecycle": 900.0,
        "cfe_pct": cfe_pct,
        "re_pct": 1.0,
        "data_source": "Grid Office",
        "data_estimated": "false",
        "estimation_method": None,
        "file_path": "/landing/IT_north.parquet",
        "landed_at": datetime(2024, 1, 1),
        "received_at": datetime(2024, 1, 1),
        "message_id": 1,
    } | overrides


def make_csv_row(
    time="2023-01-01 00:00:00", carbon="100", cfe="50", zone="IT-N", name="North"
) -> str:
    """Build one line of an hourly CSV file."""
    return f"{time},Ardia,{name},{zone},{carbon},900,{cfe},1,Grid Office,false,"


def write_csv(path: Path, *rows: str, header: str = STANDARD_HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *rows, ""]), encoding="utf-8")


def as_arrow(rows: list[dict], table: WarehouseTable = READINGS) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_df(
    spark: SparkSession, rows: list[dict], table: WarehouseTable = READINGS
) -> DataFrame:
    return spark.createDataFrame(as_arrow(rows, table), table.schema)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, exact_types=False
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    left, right = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        left, right, check_dtype=exact_types, rtol=1e-9, atol=1e-9
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().partition("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        n_rows = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node.nodeName() == "Exchange":
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
        return n_rows

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def settings_of(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they revert to defaults, not to previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


class Warehouse:
    """A directory of the five warehouse tables, queryable from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.path = str(folder)
        self._database = duckdb.connect()
        for table in TABLES:
            self._database.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )

    def read(self, table: WarehouseTable = READINGS) -> DataFrame:
        return table.read(self.spark, self.path)

    def query(self, name: str) -> pd.DataFrame:
        return to_pandas(QUERIES[name](self.spark, self.path))

    def execute(self, statement: str) -> pd.DataFrame:
        return self._database.sql(statement).to_arrow_table().to_pandas()

    def sql(self, statement: str) -> pd.DataFrame:
        """Run a DuckDB statement that may reference the shared views."""
        return self.execute(with_shared_views(statement))


def write_warehouse(
    spark: SparkSession, folder: Path, **rows_by_table: list[dict]
) -> Warehouse:
    """Write all warehouse tables as Parquet, leaving unspecified tables empty."""
    for table in TABLES:
        arrow_table = as_arrow(rows_by_table.get(table.name, []), table)
        pq.write_table(
            arrow_table, folder / f"{table.name}.parquet", row_group_size=500
        )
    return Warehouse(spark, folder)
