"""Per-zone time series: smoothing, patterns, gap filling and downsampling.

Parameters named `series` expect the output of `operators.readings.current_readings`.
"""
