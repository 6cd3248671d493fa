"""Streaming jobs that process files as they arrive in the landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.calendar import month_label, month_index
from gridtally.functions.paths import country_code, is_result_path
from gridtally.operators import stats
from gridtally.operators.ranking import top_and_bottom_months
from gridtally.operators.readings import filter_valid_readings
from gridtally.plans.ingest.store import ReadingStore
from gridtally.sources.folders import number_lines
from gridtally.sources.warehouse import CSV_LINES, READINGS
from gridtally.streaming.job import StreamJob, is_batch_committed


class LiveAnnualStats(StreamJob):
    """Maintains annual report statistics by zone ID. Each batch upserts the groups it changed."""

    source = READINGS
    key = ("country_code", "year", "zone_id")

    def changes(self, stream: DataFrame) -> DataFrame:
        df = filter_valid_readings(stream, "zone_id").filter(~is_result_path())
        return stats.compute_statistics(
            df, country_code(), F.year("ts").alias("year"), "zone_id"
        )


class LiveMonthlyRankings(StreamJob):
    """Ranks each country's highest and lowest months.

    The state is only one row per country code and month, so each batch recomputes all rankings.
    """

    source = READINGS
    output_mode = "complete"

    def changes(self, stream: DataFrame) -> DataFrame:
        by_month = filter_valid_readings(stream).groupBy(
            country_code(), month_index("ts").alias("month")
        )
        return by_month.agg(*stats.aggregates("mean"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        rankings = top_and_bottom_months(batch, ["country_code"]).select(
            "country_code",
            "ranking",
            "position",
            month_label("month").alias("month"),
            *stats.MEAN_COLUMNS
        )
        self.table.replace(rankings, batch=batch_id)


class LiveIngest(StreamJob):
    """Loads each arriving CSV file exactly once into the `ReadingStore` at the job's path.

    The stream must deliver complete files, either as numbered lines or from `stream_text_folder`.
    """

    source = CSV_LINES
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.readings = ReadingStore(spark, path)

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch if "line_no" in batch.columns else number_lines(batch)
        self.readings.load(lines, batch=batch_id)

    def has_stored(self, batch_id: int) -> bool:
        return is_batch_committed(self.readings.progress(), batch_id)

    def result(self) -> DataFrame:
        return self.readings.ledger()


def stream_annual_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the annual report statistics as hourly files arrive.

    Returns one row per country code, year and zone ID, with the row count and the six statistics.
    Files whose path contains `result` are skipped. Files that arrive years late are still included.
    """
    return LiveAnnualStats.run(spark, data_dir, output_dir)


def stream_monthly_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each country's top and bottom five months by carbon and CFE means as files arrive.

    Returns one row per country code, ranking and position. Each batch overwrites the rankings, so
    months that no longer qualify are removed.
    """
    return LiveMonthlyRankings.run(spark, data_dir, output_dir)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each arriving CSV file exactly once, and account for all of its lines.

    Valid lines are written to a Parquet store and invalid lines are quarantined. Returns the ingest
    ledger: one row per file, with its rejection status, both line counts and its time range.
    """
    return LiveIngest.run(spark, data_dir, output_dir)
