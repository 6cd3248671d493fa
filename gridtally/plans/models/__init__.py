"""Models for zone and day clustering, level shift detection, forecasting, imputation and scoring."""

from datetime import datetime

# Models evaluated on holdout data are trained on readings before this timestamp.
HOLDOUT_START = datetime(2024, 1, 1)
