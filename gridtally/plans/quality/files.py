"""File-level data quality checks for ingested files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import is_on_the_hour
from gridtally.functions.validity import finite_or_null, has_fields, is_finite
from gridtally.operators import stats
from gridtally.operators.readings import CORE_FIELDS, STRICT_FIELDS
from gridtally.operators.skew import prepare_lookup
from gridtally.schema import HEADINGS, MEASURE_NAMES, STANDARD_HEADER
from gridtally.sources.csv_lines import (
    BYTE_ORDER_MARK,
    first_lines,
    strip_byte_order_mark,
)
from gridtally.sources.warehouse import CSV_LINES, READINGS


def audit_headers(lines: DataFrame) -> DataFrame:
    """Compare each CSV file's first line with the standard header and count its repeats."""
    headers = first_lines(lines).select(
        "file_path",
        strip_byte_order_mark("first_line").alias("header"),
        F.col("first_line").startswith(BYTE_ORDER_MARK).alias("has_bom"),
    )
    n_missing = F.size(F.array_except(F.lit(list(HEADINGS)), F.split("header", ",")))
    status = (
        F.when(F.col("header") == STANDARD_HEADER, "standard")
        .when(n_missing == 0, "rearranged")
        .when(n_missing == len(HEADINGS), "absent")
        .otherwise("incomplete")
    )
    header_lookup = prepare_lookup(
        headers.withColumns({"status": status, "n_missing": n_missing})
    )
    return (
        lines.join(header_lookup, "file_path")
        .groupBy("file_path", "status", "has_bom", "n_missing")
        .agg(
            stats.row_count("n_lines"),
            # Without a byte-order mark, the first line also matches, so subtract it.
            F.expr("count_if(line_text = header) - IF(has_bom, 0, 1) AS n_repeated"),
        )
    )


def audit_required_fields(readings: DataFrame) -> DataFrame:
    """Count the rows per file that pass the required-field check of each report and mode."""
    has_core_fields = has_fields(*CORE_FIELDS)
    has_strict_fields = has_core_fields & has_fields(*STRICT_FIELDS)
    return readings.groupBy("file_path").agg(
        stats.row_count(),
        F.count_if(has_core_fields).alias("n_monthly"),
        F.count_if(has_core_fields & has_fields("zone_id")).alias("n_annual_by_id"),
        F.count_if(has_core_fields & has_fields("zone_name")).alias("n_annual_by_name"),
        F.count_if(has_strict_fields).alias("n_monthly_strict"),
        F.avg(F.when(has_core_fields, F.col("ci_direct"))).alias("carbon_mean"),
        F.avg(F.when(has_strict_fields, F.col("ci_direct"))).alias(
            "carbon_mean_strict"
        ),
    )


def plausibility_rules() -> dict[str, Column]:
    """Return the violation predicate for each rule. Comparisons ignore non-finite values."""
    direct, lifecycle, cfe, renewable = map(finite_or_null, MEASURE_NAMES)
    return {
        "not_finite": ~F.least(*map(is_finite, MEASURE_NAMES)),
        "negative_intensity": F.least(direct, lifecycle) < 0,
        "percent_range": (F.least(cfe, renewable) < 0)
        | (F.greatest(cfe, renewable) > 100),
        "renewable_above_cfe": renewable > cfe,
        "direct_above_lifecycle": direct > lifecycle,
        "off_hour": ~is_on_the_hour("ts"),
    }


def audit_plausibility(readings: DataFrame) -> DataFrame:
    """Compute the violation count and time range per file and violated rule in a single pass."""
    findings = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(is_violation).alias("n_broken"),
            stats.row_count(),
            F.min(F.when(is_violation, F.col("ts"))).alias("first_ts"),
            F.max(F.when(is_violation, F.col("ts"))).alias("last_ts"),
        )
        for rule, is_violation in plausibility_rules().items()
    ]
    file_findings = readings.groupBy("file_path").agg(
        F.array(*findings).alias("findings")
    )
    return file_findings.select("file_path", F.inline("findings")).filter(
        "n_broken > 0"
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect non-standard CSV headers, which can make positional parsing return wrong values.

    Returns one row per file. `status` is `standard`, `rearranged` (all eleven columns present),
    `incomplete` or `absent` (none present). `n_repeated` counts later lines that equal the header.
    """
    return audit_headers(CSV_LINES.read(spark, data_dir))


def required_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows passing each required-field rule, to explain differences between report modes.

    Returns one row per file. All rules require a timestamp and both reported measures. The annual
    rules also require the zone id or name, and the strict monthly rule the other two measures.
    """
    return audit_required_fields(READINGS.read(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible values, most of which pass validation and distort the reports.

    Returns one row per file and violated rule (see `plausibility_rules`), with the violation count
    and the first and last timestamp. Nulls do not violate any rule.
    """
    return audit_plausibility(READINGS.read(spark, data_dir))
