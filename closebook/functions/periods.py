"""Calendar period expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_PATTERN = r"\A[0-9]{4}-(0?[1-9]|1[0-2])\z"


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def parse_month(column: str) -> str:
    """Return SQL that parses '2025-06' or '2025-6' to the month's first day; null otherwise."""
    return f"if({column} RLIKE r'{_MONTH_PATTERN}', try_cast({column} AS date), NULL)"


def posting_lag_days() -> Column:
    """Return the calendar days from a line's ``ledger_date`` to its journal's ``posted_at``."""
    return F.datediff(F.col("posted_at").cast("date"), "ledger_date")


def timestamp_ntz_literal(timestamp: date | None) -> Column:
    """Build a ``timestamp_ntz`` literal for comparison with ``posted_at`` or ``received_at``."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
