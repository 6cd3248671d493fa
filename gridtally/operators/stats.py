"""Mean, minimum and maximum of the two reported measures, directly or from partial aggregates.

A partial holds a count and each measure's sum, minimum and maximum. Partials merge to the same
totals however the rows are split, so hourly data is scanned once and rolled up to coarser grains.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName
from gridtally.functions.calendar import month_index
from gridtally.functions.paths import country_code
from gridtally.operators.readings import filter_valid_readings

MEASURES = {"carbon": "ci_direct", "cfe": "cfe_pct"}
MEAN_COLUMNS = ("carbon_mean", "cfe_mean")
STATISTIC_COLUMNS = (
    "carbon_mean",
    "carbon_min",
    "carbon_max",
    "cfe_mean",
    "cfe_min",
    "cfe_max",
)
# Maps each partial aggregate column to its merge function.
PARTIAL_MERGE_FUNCTIONS = {
    "n_rows": "sum",
    **{
        f"{measure}_{func}": func
        for measure in MEASURES
        for func in ("sum", "min", "max")
    },
}


def aggregates(*funcs: str) -> list[Column]:
    """Build `carbon_<func>` and `cfe_<func>` aggregates for functions such as `mean` or `max`."""
    return [
        F.expr(f"{func}({column}) AS {measure}_{func}")
        for measure, column in MEASURES.items()
        for func in funcs
    ]


def row_count(name: str = "n_rows") -> Column:
    """Return a row count aggregate aliased as `name`."""
    return F.expr(f"count(*) AS {name}")


def merge_aggregates(funcs_by_column: Mapping[str, str]) -> list[Column]:
    """Build a `sum`, `min` or `max` aggregate for each column, preserving its name."""
    return [
        F.expr(f"{func}({name}) AS {name}") for name, func in funcs_by_column.items()
    ]


def compute_statistics(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute `n_rows` and the six statistics per key."""
    return df.groupBy(*keys).agg(row_count(), *aggregates("mean", "min", "max"))


def partial_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute a partial from readings."""
    return [row_count(), *aggregates("sum", "min", "max")]


def compute_partials(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute mergeable partial aggregates per key."""
    return df.groupBy(*keys).agg(*partial_aggregates())


def merge(partials: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Merge partials per key."""
    return partials.groupBy(*keys).agg(*merge_aggregates(PARTIAL_MERGE_FUNCTIONS))


def finalize_partials(partials: DataFrame) -> DataFrame:
    """Convert partials to final statistics by replacing each sum with its mean."""
    mean_exprs = {
        f"{name}_sum": f"{name}_sum / n_rows AS {name}_mean" for name in MEASURES
    }
    return partials.selectExpr(
        *(mean_exprs.get(name, f"`{name}`") for name in partials.columns)
    )


def compute_country_partials(df: DataFrame, *keys: str) -> DataFrame:
    """Compute partials per `country_code` and key, taking the country from the source file path.

    Rows are pre-aggregated by file, so the path is parsed once per file rather than per row.
    """
    return merge(compute_partials(df, "file_path", *keys), country_code(), *keys)


def compute_yearly_statistics(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute statistics of valid readings per key and `year`, including duplicates."""
    return compute_statistics(
        filter_valid_readings(readings, *keys), *keys, F.year("ts").alias("year")
    )


def compute_monthly_statistics(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute statistics of valid readings per key and `month` index, including duplicates."""
    return compute_statistics(
        filter_valid_readings(readings, *keys), *keys, month_index("ts").alias("month")
    )
