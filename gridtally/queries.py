"""Registry of all named queries, grouped by subject.

Each query takes a SparkSession and the warehouse directory, and returns a DataFrame. Queries that
write files or tables also accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.
"""

from gridtally.plans.comparisons import distributions, peers, rankings, rollups, trends
from gridtally.plans.ingest import backfill, export, folders, store
from gridtally.plans.models import (
    anomalies,
    clusters,
    correlation,
    forecasts,
    levels,
    lifecycle,
    reconstruction,
)
from gridtally.plans.quality import (
    clipping,
    coverage,
    delays,
    files,
    modes,
    outliers,
    provenance,
)
from gridtally.plans.reports import all_countries, annual, monthly
from gridtally.plans.revisions import audits, current, partials, refresh, zone_names
from gridtally.plans.series import curves, downsampling, patterns
from gridtally.plans.sketches import sampling, similar_zones, summaries
from gridtally.streaming import landing, means, monitors

SUBJECTS = {
    "Reports": (
        annual.annual_stats,
        annual.annual_report_text,
        annual.annual_report_csv,
        annual.annual_report_parquet,
        annual.annual_report_converted,
        annual.annual_result_lines,
        annual.annual_points_export,
        annual.annual_report_preview,
        monthly.monthly_report_text,
        monthly.monthly_report_csv,
        monthly.monthly_report_parquet,
        monthly.monthly_report_converted,
        monthly.monthly_points_export,
        monthly.monthly_means,
        monthly.monthly_means_strict,
        monthly.monthly_rankings,
        all_countries.all_reports_resumable,
    ),
    "Ingest and export": (
        store.csv_to_parquet_ingest,
        store.csv_line_quarantine,
        store.csv_quarantine_recovery,
        folders.converted_parquet_normalize,
        folders.file_country_inventory,
        folders.mixed_source_annual_stats,
        folders.csv_parquet_reconciliation,
        export.country_csv_export,
        backfill.hourly_points_retention,
    ),
    "Revisions": (
        current.latest_readings_table,
        current.feed_upsert_readings,
        partials.monthly_partials_store,
        partials.annual_from_partials,
        refresh.incremental_annual_refresh,
        audits.monthly_restatements,
        audits.annual_stats_as_of,
        audits.annual_repeat_bias,
        audits.superseded_files,
        zone_names.zone_name_history,
    ),
    "Quality": (
        files.csv_header_audit,
        files.required_field_audit,
        files.implausible_readings,
        modes.report_mode_differences,
        coverage.coverage_gaps,
        coverage.monthly_completeness,
        outliers.stuck_value_runs,
        outliers.hour_of_day_outliers,
        clipping.clipped_annual_means,
        provenance.estimated_share_by_source,
        delays.feed_delay_percentiles,
    ),
    "Comparisons": (
        rankings.monthly_rankings_by_zone,
        rankings.zone_league_table,
        rankings.extreme_hours_by_country,
        rollups.calendar_rollup,
        rollups.local_hour_profile,
        distributions.country_percentiles,
        distributions.intensity_duration_curve,
        distributions.carbon_cfe_relation,
        peers.zone_vs_country_gap,
        peers.country_hourly_comparison,
        trends.year_over_year_change,
        trends.zone_carbon_trend,
        trends.seasonal_decomposition,
    ),
    "Time series": (
        curves.rolling_day_means,
        curves.smoothed_intensity,
        curves.gap_filled_series,
        patterns.cleanest_daily_window,
        patterns.carbon_free_streaks,
        patterns.steepest_ramps,
        downsampling.dashboard_daily_series,
        downsampling.compressed_series,
    ),
    "Sketches": (
        summaries.approx_intensity_quantiles,
        summaries.approx_distinct_zone_hours,
        sampling.stratified_reading_sample,
        similar_zones.approx_similar_zones,
    ),
    "Models": (
        clusters.zone_year_clusters,
        clusters.daily_shape_clusters,
        correlation.correlated_zone_groups,
        levels.level_shift_segments,
        levels.coverage_adjusted_monthly_means,
        forecasts.day_ahead_forecast,
        forecasts.monthly_outlook,
        lifecycle.lifecycle_imputation,
        lifecycle.estimated_flag_classifier,
        anomalies.learned_anomaly_scores,
        reconstruction.long_gap_reconstruction,
    ),
    "Streams": (
        landing.stream_annual_stats,
        landing.stream_monthly_rankings,
        landing.stream_csv_ingest,
        means.stream_daily_means_late_split,
        means.stream_sliding_country_means,
        means.stream_revised_monthly_means,
        monitors.stream_latest_per_zone,
        monitors.stream_high_carbon_episodes,
        monitors.stream_silent_zones,
        monitors.stream_estimate_errors,
    ),
}

QUERIES = {query.__name__: query for queries in SUBJECTS.values() for query in queries}

# Job classes behind the streaming queries, used to run them continuously.
STREAMS = {
    "stream_annual_stats": landing.LiveAnnualStats,
    "stream_monthly_rankings": landing.LiveMonthlyRankings,
    "stream_csv_ingest": landing.LiveIngest,
    "stream_daily_means_late_split": means.LiveDailyMeans,
    "stream_sliding_country_means": means.LiveCountryWindows,
    "stream_revised_monthly_means": means.LiveRevisedMonths,
    "stream_latest_per_zone": monitors.LiveBoard,
    "stream_high_carbon_episodes": monitors.LiveEpisodes,
    "stream_silent_zones": monitors.LiveSilences,
    "stream_estimate_errors": monitors.LiveEstimateErrors,
}
