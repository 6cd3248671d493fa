"""Data quality audits to diagnose suspect reports: bad headers, missing hours and invalid values."""
