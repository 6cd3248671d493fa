"""Writers for consumers outside Spark: report files, CSV exports and time-series points."""
