"""Default values for the jobs' date parameters."""

from datetime import date

RUN_DATE = date(2025, 10, 24)
LOAD_DATE = date(2025, 10, 15)
MERGE_DATE = date(2025, 10, 14)
RELOAD_DATE = date(2025, 10, 14)

HISTORY_START = date(2025, 7, 19)
HISTORY_END = date(2025, 9, 30)
COMPARISON_DATE = date(2025, 8, 1)
AS_OF_DATE = date(2025, 8, 31)
