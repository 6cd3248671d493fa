"""Comparisons across zones, countries and periods: rankings, rollups, distributions and trends."""
