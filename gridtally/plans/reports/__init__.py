"""The published reports: yearly zone statistics, monthly means and their rankings."""
