"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def epoch_ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds as UTC wall time (timestamp_ntz)."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_datetime_text(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as timestamp_ntz; any other form (or an impossible date) gives NULL."""
    return F.when(text.rlike(DATETIME_TEXT), text.try_cast("timestamp_ntz"))


def month_end(ts: Column) -> Column:
    return F.last_day(ts)
