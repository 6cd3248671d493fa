"""The annual report: each zone's yearly mean, minimum and maximum, in one file per country.

All countries are computed in one pass. Text mode groups by zone id and table mode by display name,
so table mode merges zones that share a name and splits a renamed zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.formatting import format_csv_line
from gridtally.functions.parsing import parse_leading_year, parse_number
from gridtally.functions.paths import country_code, is_result_path
from gridtally.functions.validity import filled_or_null, has_fields, is_filled
from gridtally.operators import stats
from gridtally.operators.ranking import top_k
from gridtally.operators.readings import CORE_FIELDS, filter_valid_readings
from gridtally.plans.reports.inputs import (
    FileChoice,
    Format,
    HourlyInput,
    Mode,
    WarehouseInput,
    as_input,
    is_text_mode,
)
from gridtally.sinks import report_files
from gridtally.sinks.points import (
    FIRST_YEAR,
    LAST_YEAR,
    FolderSink,
    PointSink,
    Target,
    as_points,
)
from gridtally.sources.csv_summaries import SummarySpec, summarize_by_position
from gridtally.sources.warehouse import READINGS
from gridtally.storage.workspace import materialize, run_folder

# Downstream file consumers and dashboards depend on these names.
FILE_NAME = "query1_%s.csv"
HEADER = "date,zone_id,carbon_mean,carbon_min,carbon_max,cfe_mean,cfe_min,cfe_max"
MEASUREMENT = "carbon_data"
TARGET = Target("Q1", is_summary=True)
# Dashboards expect each yearly point to be timestamped 1 January of the previous year.
YEAR_OFFSET = -1

TEXT_PARSERS = {
    "ts": parse_leading_year,
    "zone_id": filled_or_null,
    "ci_direct": parse_number,
    "cfe_pct": parse_number,
}


def run(
    spark: SparkSession,
    source: HourlyInput | str,
    result_dir: str,
    mode: str,
    file_format: str,
    save_points: bool = False,
    sink: PointSink | None = None,
) -> DataFrame:
    """Publish the annual report, preview each file, and return the report rows.

    `source` is usually the path to a directory of hourly files. Files whose path contains `result`
    are skipped. If `save_points` is set, the statistics are also written to `sink`, which defaults
    to `<result_dir>/points`.
    """
    source = as_input(spark, source)
    file_filter = FileChoice(skip_results=True)
    if is_text_mode(mode, file_format):
        file_partials = partials_from_text(source.lines(file_filter))
        zone = "zone_id"
    else:
        # Points are always tagged by id. Grouping by both columns feeds both outputs in one scan.
        zone_cols = ["zone_name", "zone_id"] if save_points else ["zone_name"]
        file_partials = source.summarized(
            file_format,
            [*CORE_FIELDS, *zone_cols],
            file_filter,
            yearly_summary(*zone_cols),
        )
        zone = "zone_name"
    if not save_points:
        return publish(file_partials, zone, result_dir)
    return publish(
        file_partials,
        zone,
        result_dir,
        sink or FolderSink(spark, f"{result_dir}/points"),
    )


def yearly_summary(*zone_cols: str) -> SummarySpec:
    """Build the spec to partially aggregate readings by file, year (`date`) and `zone_cols`."""
    keys = {"date": F.year("ts")} | {zone: F.col(zone) for zone in zone_cols}
    return SummarySpec(keys, stats.partial_aggregates(), has_fields(*CORE_FIELDS))


def partials_from_text(lines: DataFrame) -> DataFrame:
    """Compute partial aggregates per file, year and zone id from raw lines.

    The year is the first four digits of the timestamp, even if the timestamp is invalid.
    """
    keys = {"date": F.col("ts"), "zone_id": F.col("zone_id")}
    spec = SummarySpec(keys, stats.partial_aggregates(), F.lit(True))
    return summarize_by_position(lines, TEXT_PARSERS, spec)


def rows_from_table(readings: DataFrame) -> DataFrame:
    """Filter to valid readings, exclude result files and add the year as `date`."""
    return (
        filter_valid_readings(readings)
        .filter(~is_result_path())
        .withColumn("date", F.year("ts"))
    )


def publish(
    file_partials: DataFrame, zone: str, result_dir: str, sink: PointSink | None = None
) -> DataFrame:
    """Write and preview each country's report from per-file partials, grouped by column `zone`."""
    if sink is None:
        partials = stats.merge(file_partials, country_code(), "date", zone)
    else:
        zone_partials = materialize(
            stats.merge(
                file_partials, country_code(), "date", *sorted({zone, "zone_id"})
            )
        )
        sink.deliver(TARGET, points(zone_partials))
        partials = stats.merge(zone_partials, "country_code", "date", zone)
    report = materialize(
        stats.finalize_partials(partials.filter(is_filled(zone))).drop("n_rows")
    )
    lines = report_files.build_file_lines(build_file_rows(report, zone), "date", zone)
    report_files.show(
        report.sparkSession, result_dir, report_files.publish(lines, result_dir)
    )
    return report


def build_file_rows(report: DataFrame, zone: str) -> DataFrame:
    """Add the `file_name`, `header` and `line_text` columns to the report."""
    return report.withColumns(
        {
            "file_name": F.format_string(FILE_NAME, "country_code"),
            "header": F.lit(HEADER),
            "line_text": format_csv_line(
                [F.col("date").cast("string"), zone], stats.STATISTIC_COLUMNS
            ),
        }
    )


def points(partials: DataFrame, year_offset: int = YEAR_OFFSET) -> DataFrame:
    """Build one point per `year` and `zone_id` from partials with `date` and `zone_id` columns."""
    valid_partials = partials.filter(
        is_filled("zone_id") & F.col("date").between(FIRST_YEAR, LAST_YEAR)
    )
    yearly_stats = stats.finalize_partials(
        stats.merge(valid_partials, F.col("date").alias("year"), "zone_id")
    )
    point_time = F.make_date(F.col("year") + year_offset, F.lit(1), F.lit(1))
    return as_points(
        yearly_stats, MEASUREMENT, ["zone_id"], stats.STATISTIC_COLUMNS, point_time
    )


def compute_zone_statistics(readings: DataFrame, zone: str = "zone_id") -> DataFrame:
    """Compute report rows per `country_code`, year (`date`) and `zone` without publishing them."""
    rows = rows_from_table(readings).filter(is_filled(zone))
    return stats.finalize_partials(
        stats.compute_country_partials(rows, "date", zone)
    ).drop("n_rows")


def annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual report's zone statistics without writing any files.

    Returns one row per country code, year (`date`) and zone id, sorted by those keys, with the
    mean, minimum and maximum of carbon intensity and carbon-free share. Input is not deduplicated.
    """
    return compute_zone_statistics(READINGS.read(spark, data_dir)).orderBy(
        "country_code", "date", "zone_id"
    )


def annual_report_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the annual report by zone id from raw CSV text, and return its rows.

    Lines are split on every comma and parsed by position, so any header is accepted. A line is
    included if it starts with four digits (the year) and has a zone id and both measures.
    """
    source = WarehouseInput(spark, data_dir)
    result_dir = output_dir or run_folder(spark, "annual-report")
    return run(spark, source, result_dir, Mode.TEXT, Format.CSV)


def annual_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the annual report by zone name from validated CSV files, and return its rows.

    Files without the standard header are logged as errors and skipped. Quoted fields are supported,
    and a line is included if it has a valid timestamp, a zone name and both measures.
    """
    source = WarehouseInput(spark, data_dir)
    result_dir = output_dir or run_folder(spark, "annual-report")
    return run(spark, source, result_dir, Mode.TABLE, Format.CSV)


def annual_report_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the annual report by zone name from the typed readings, and return its rows.

    Returns one row per country code, year and zone name. The output files store the name in the
    `zone_id` column, so that both modes produce the same file schema.
    """
    source = WarehouseInput(spark, data_dir)
    result_dir = output_dir or run_folder(spark, "annual-report")
    return run(spark, source, result_dir, Mode.TABLE, Format.PARQUET)


def annual_report_converted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the annual report by zone name from converted Parquet files, and return its rows.

    These files store every value as a string. Values are parsed first, so minima and maxima are
    numeric rather than lexicographic.
    """
    source = WarehouseInput(spark, data_dir, converted=True)
    result_dir = output_dir or run_folder(spark, "annual-report")
    return run(spark, source, result_dir, Mode.TABLE, Format.PARQUET)


def annual_result_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the annual report by zone id, and return the CSV lines as written.

    Returns one row per country code and line. Line 1 is the header, with null `year` and `zone_id`.
    Numbers have six decimals, and an id is quoted only if it contains a comma, quote or line break.
    """
    report = materialize(compute_zone_statistics(READINGS.read(spark, data_dir)))
    lines = report_files.build_file_lines(
        build_file_rows(report, "zone_id"), "date", "zone_id"
    )
    report_files.publish(lines, output_dir or run_folder(spark, "annual-report"))
    return lines.selectExpr(
        "country_code",
        "line_no",
        "IF(line_no > 1, date, NULL) AS year",
        "IF(line_no > 1, zone_id, NULL) AS zone_id",
        "line_text",
    )


def annual_points_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each zone's yearly statistics to the dashboard target, and return the points.

    Returns one row per year and zone id, with `line` in line protocol. Points are timestamped
    1 January of the previous year and upserted by zone and timestamp.
    """
    rows = rows_from_table(READINGS.read(spark, data_dir))
    yearly_points = materialize(points(stats.compute_partials(rows, "date", "zone_id")))
    FolderSink(spark, output_dir or run_folder(spark, "points")).deliver(
        TARGET, yearly_points
    )
    return yearly_points.select(
        "year", "zone_id", "time_ns", *stats.STATISTIC_COLUMNS, "line"
    )


def annual_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each country's annual report for review before publishing.

    The rows match `annual_stats`, plus their `position` in the country's file.
    """
    report = compute_zone_statistics(READINGS.read(spark, data_dir))
    return top_k(
        report, ["country_code"], ["date", "zone_id"], report_files.PREVIEW_ROWS
    )
