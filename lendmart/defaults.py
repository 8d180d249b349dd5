"""Default reporting dates and periods for the queries that run over a Parquet folder."""

from datetime import date, datetime

DEFAULT_REPORT_DATE = date(2026, 7, 8)
DEFAULT_REPORT_PERIOD = "202607"
PREVIOUS_PERIOD = "202606"
NEXT_PERIOD = "202608"
PERIOD_START = datetime(2026, 7, 1)
