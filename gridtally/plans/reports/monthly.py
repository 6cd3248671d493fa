"""The monthly report for one country: its monthly means, and the highest and lowest months.

All rows are weighted equally, regardless of zone.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.calendar import month_label, month_index
from gridtally.functions.formatting import format_csv_line
from gridtally.functions.parsing import parse_month_label, parse_number, parse_time
from gridtally.functions.paths import is_country_file
from gridtally.functions.validity import filled_or_null, has_fields
from gridtally.operators import stats
from gridtally.operators.ranking import TOP_K, top_and_bottom_months
from gridtally.operators.readings import (
    CORE_FIELDS,
    STRICT_FIELDS,
    filter_valid_readings,
)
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
from gridtally.sources.csv_summaries import (
    SummarySpec,
    summarize_by_header,
    summarize_by_position,
)
from gridtally.sources.warehouse import CSV_LINES, READINGS
from gridtally.storage.filesystem import Folder
from gridtally.storage.workspace import materialize, run_folder

# Downstream file consumers and dashboards depend on these names and their ordering.
DEFAULT_COUNTRY = "IT"
FULL_FILE_NAME = "query2_%s_full.csv"
RANKING_FILE_NAME = "query2_%s_rk.csv"
HEADER = "date,carbon_intensity,cfe"
SECTIONS = ["full", "carbon_desc", "carbon_asc", "cfe_desc", "cfe_asc"]
MEASUREMENT = "monthly_carbon_stats"
TARGET = Target("Q2", is_summary=True)


def run(
    spark: SparkSession,
    source: HourlyInput | str,
    result_dir: str,
    mode: str,
    file_format: str = "csv",
    save_points: bool = False,
    sink: PointSink | None = None,
    country: str = DEFAULT_COUNTRY,
    strict: bool = False,
) -> DataFrame:
    """Publish a country's monthly report, preview both files, and return the report rows.

    `source` is usually the path to a directory of hourly files. Text mode always requires all four
    measures; table mode does only if `strict` is set. If `save_points` is set, the means are also
    written to `sink`, which defaults to `<result_dir>/points`.
    """
    source = as_input(spark, source)
    file_filter = FileChoice(country)
    if is_text_mode(mode, file_format):
        months = means_from_text(source.lines(file_filter), country)
    elif Format(file_format) is Format.CSV:
        months = means_from_csv(source.lines(file_filter), country, strict)
    else:
        months = means_from_table(source.readings(file_filter), country, strict)
    if not save_points:
        return publish(months, result_dir, country)
    return publish(
        months, result_dir, country, sink or FolderSink(spark, f"{result_dir}/points")
    )


def means_from_text(lines: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Compute monthly means from raw lines, also requiring both `STRICT_FIELDS` to be non-empty.

    An unparseable timestamp is kept verbatim as the `date`, so that it is visible in the report.
    """

    def parse_month_or_raw(raw_ts):
        month = F.translate(raw_ts.substr(1, 7), "-", "_")
        return F.when(parse_time(raw_ts).isNotNull(), month).otherwise(
            filled_or_null(raw_ts)
        )

    parsers = {
        "ts": parse_month_or_raw,
        "ci_direct": parse_number,
        "cfe_pct": parse_number,
    }
    parsers |= dict.fromkeys(STRICT_FIELDS, filled_or_null)
    spec = SummarySpec({"date": F.col("ts")}, stats.partial_aggregates(), F.lit(True))
    file_partials = summarize_by_position(
        lines.filter(is_country_file(country)), parsers, spec
    )
    months = stats.finalize_partials(stats.merge(file_partials, "date"))
    return months.select(
        F.lit(country).alias("country_code"), "date", *stats.MEAN_COLUMNS
    )


def means_from_csv(
    lines: DataFrame, country: str = DEFAULT_COUNTRY, strict: bool = False
) -> DataFrame:
    """Compute monthly means as in `means_from_table`, from CSV files with the standard header."""
    fields = (*CORE_FIELDS, *STRICT_FIELDS) if strict else CORE_FIELDS
    spec = SummarySpec(
        {"month": month_index("ts")}, stats.partial_aggregates(), has_fields(*fields)
    )
    file_partials = summarize_by_header(
        lines.filter(is_country_file(country)), fields, spec
    )
    return stats.finalize_partials(stats.merge(file_partials, "month")).select(
        F.lit(country).alias("country_code"),
        month_label("month").alias("date"),
        *stats.MEAN_COLUMNS,
    )


def means_from_table(
    readings: DataFrame, country: str = DEFAULT_COUNTRY, strict: bool = False
) -> DataFrame:
    """Average typed readings by month. `strict` requires all four measures, as in text mode."""
    return (
        filter_valid_readings(
            readings.filter(is_country_file(country)),
            *(STRICT_FIELDS if strict else ()),
        )
        .groupBy(month_index("ts").alias("month"))
        .agg(*stats.aggregates("mean"))
        .select(
            F.lit(country).alias("country_code"),
            month_label("month").alias("date"),
            *stats.MEAN_COLUMNS,
        )
    )


def means_of_all_countries(readings: DataFrame, *required: str) -> DataFrame:
    """Average the valid rows that have the `required` fields by `country_code` and month (`date`)."""
    rows = filter_valid_readings(readings, *required).withColumn(
        "month", month_index("ts")
    )
    return stats.finalize_partials(
        stats.compute_country_partials(rows, "month")
    ).select(
        "country_code",
        month_label("month").alias("date"),
        "n_rows",
        *stats.MEAN_COLUMNS,
    )


def build_sections(months: DataFrame, k: int = TOP_K) -> DataFrame:
    """Build each country's date-ordered `full` section and four rankings, with row `position`."""
    position = F.row_number().over(Window.partitionBy("country_code").orderBy("date"))
    full = months.withColumns({"ranking": F.lit("full"), "position": position})
    ranked = top_and_bottom_months(months, ["country_code"], "date", k)
    return full.unionByName(ranked).withColumnRenamed("ranking", "section")


def file_rows(report: DataFrame) -> DataFrame:
    """Add `file_name`, `header`, `line_text` and `section_no` (the sort key before `position`)."""
    return report.withColumns(
        {
            "file_name": F.when(
                F.col("section") == "full",
                F.format_string(FULL_FILE_NAME, "country_code"),
            ).otherwise(F.format_string(RANKING_FILE_NAME, "country_code")),
            "header": F.lit(HEADER),
            "line_text": format_csv_line(["date"], stats.MEAN_COLUMNS),
            "section_no": F.array_position(F.lit(SECTIONS), F.col("section")),
        }
    )


def publish(
    months: DataFrame, result_dir: str, country: str, sink: PointSink | None = None
) -> DataFrame:
    """Write and preview the full report file and the rankings file.

    If `months` is empty, both are written with only a header, so no stale data stays published.
    """
    months = materialize(months)
    if sink is not None:
        export_points(months, sink, country)
    # A single task writes all months anyway, so coalesce first to rank them without a shuffle.
    report = build_sections(months.coalesce(1))
    lines = report_files.build_file_lines(file_rows(report), "section_no", "position")
    file_names = [FULL_FILE_NAME % country, RANKING_FILE_NAME % country]
    if not report_files.publish(lines, result_dir):
        for file_name in file_names:
            Folder(months.sparkSession, result_dir).write_line(file_name, HEADER)
    report_files.show(months.sparkSession, result_dir, file_names)
    return report.selectExpr(
        "section",
        "position",
        "date",
        "carbon_mean AS carbon_intensity",
        "cfe_mean AS cfe",
    )


def export_points(
    months: DataFrame, sink: PointSink, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Export one country's means as points timestamped at month start, and return the points.

    A `date` that is not a valid month falls back to the Unix epoch. Such points share a key and are
    deduplicated for the sink, keeping the last in report order. Dashboards expect the default
    country's series to be untagged; other countries are tagged with `country_code`.
    """
    month_start = parse_month_label("date")
    point_time = F.when(
        F.year(month_start).between(FIRST_YEAR, LAST_YEAR), month_start
    ).otherwise(F.expr("DATE '1970-01-01'"))
    tags = [] if country == DEFAULT_COUNTRY else ["country_code"]
    points = as_points(months, MEASUREMENT, tags, stats.MEAN_COLUMNS, point_time)
    deduplicated = points.groupBy("series", "time_ns").agg(
        F.max_by("line", "date").alias("line")
    )
    sink.deliver(TARGET, deduplicated)
    return points.select("date", "time_ns", *stats.MEAN_COLUMNS, "line")


def monthly_report_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly report for Italy from raw CSV text, and return its sections.

    Section `full` lists all months, and four more list the five highest and lowest by each mean.
    Fields are parsed by position, and all four measures are required. An unparseable timestamp is
    reported verbatim as its own date, so that malformed input is visible.
    """
    source = WarehouseInput(spark, data_dir)
    result_dir = output_dir or run_folder(spark, "monthly-report")
    return run(spark, source, result_dir, Mode.TEXT, Format.CSV)


def monthly_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly report for Italy from validated CSV files, and return its sections.

    Files without the standard header are logged as errors and skipped. Quoted fields are supported,
    and a line is included if it has a valid timestamp and both measures.
    """
    source = WarehouseInput(spark, data_dir)
    result_dir = output_dir or run_folder(spark, "monthly-report")
    return run(spark, source, result_dir, Mode.TABLE, Format.CSV)


def monthly_report_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly report for Italy from the typed readings, and return its sections.

    Returns one row per section and position. Months are ranked by their means at the published six
    decimals, with ties broken by earliest month. A month can appear in several rankings.
    """
    source = WarehouseInput(spark, data_dir)
    result_dir = output_dir or run_folder(spark, "monthly-report")
    return run(spark, source, result_dir, Mode.TABLE, Format.PARQUET)


def monthly_report_converted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly report for Italy from converted Parquet files, and return its sections.

    Sanitised column names and string values are first normalised to the canonical schema. Rows with
    an unparseable timestamp or measure are dropped.
    """
    source = WarehouseInput(spark, data_dir, converted=True)
    result_dir = output_dir or run_folder(spark, "monthly-report")
    return run(spark, source, result_dir, Mode.TABLE, Format.PARQUET)


def monthly_points_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the text-mode monthly means to the dashboard target, and return the points.

    Returns one row per date for Italy, timestamped at month start, or 0 if the date is not a valid
    month. The export is idempotent.
    """
    months = materialize(means_from_text(CSV_LINES.read(spark, data_dir)))
    return export_points(
        months, FolderSink(spark, output_dir or run_folder(spark, "points"))
    )


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means for every country without writing any files.

    Returns one row per country code and month (`date`), with both means and the input row count.
    """
    return means_of_all_countries(READINGS.read(spark, data_dir))


def monthly_means_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means for every country, using only rows that have all four measures.

    Applies the required-field check of text mode to typed readings, so that results from the two
    input types are comparable. The schema matches `monthly_means`.
    """
    return means_of_all_countries(READINGS.read(spark, data_dir), *STRICT_FIELDS)


def monthly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top and bottom five months by each mean without writing any files.

    There is one row per country code, ranking and position, ranked as in the monthly report.
    """
    return top_and_bottom_months(
        monthly_means(spark, data_dir), ["country_code"], "date"
    ).select("country_code", "ranking", "position", "date", *stats.MEAN_COLUMNS)
