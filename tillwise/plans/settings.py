"""Default cutoff dates for the analyses. Each is an exclusive upper bound."""

from datetime import date

LOG_STUDY_DATE = date(2019, 12, 1)
CAMPAIGN_STUDY_DATE = date(2019, 11, 1)
CHURN_CUTOFF = date(2019, 11, 1)
STREAM_STUDY_DATE = date(2020, 2, 1)
BACKTEST_SPLIT_DATE = date(2019, 11, 1)
