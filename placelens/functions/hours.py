"""Opening-hours grammar for map places.

An hours entry is a ``[day, text]`` pair. The text, stripped of white space and lower-cased, is
``closed``, ``open 24 hours`` or starts with ``TIME-TIME`` where TIME is 1-2 digits, an optional
``:MM``, optional white space and ``am``/``pm``, and the dash is ``-`` or an en dash with no space
around it. Text after the first range is ignored; nothing is range-checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space property) plus the ASCII separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
RANGE_PATTERN = r"(?U)^([0-9]{1,2})(?::([0-9]{2}))?\s*(am|pm)[-\x{2013}]([0-9]{1,2})(?::([0-9]{2}))?\s*(am|pm)"


def normalized_text(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, STRIP_PATTERN, ""))


def _clock(t: Column, hour_group: int, minute_group: int, half_group: int) -> Column:
    hour = F.regexp_extract(t, RANGE_PATTERN, hour_group).try_cast("int") % 12
    hour = hour + F.when(F.regexp_extract(t, RANGE_PATTERN, half_group) == "pm", 12).otherwise(0)
    minute = F.regexp_extract(t, RANGE_PATTERN, minute_group)
    minute = F.when(minute == "", F.lit("00")).otherwise(minute)
    return F.format_string("%02d:%s", hour, minute)


def interval(text: Column) -> Column:
    """struct(open_time, close_time) for a parseable text, NULL for closed or unparseable text."""
    t = normalized_text(text)
    parsed = F.struct(_clock(t, 1, 2, 3).alias("open_time"), _clock(t, 4, 5, 6).alias("close_time"))
    always = F.struct(F.lit("00:00").alias("open_time"), F.lit("23:59").alias("close_time"))
    return (
        F.when(t == "open 24 hours", always)
        .when(t.rlike(RANGE_PATTERN), parsed)
    )


def is_closed(text: Column) -> Column:
    return normalized_text(text) == "closed"


# Business directory hours: "H:M-H:M" with 1-2 digit parts.
BUSINESS_RANGE = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$"


def business_interval(text: Column) -> Column:
    def part(g):
        return F.lpad(F.regexp_extract(text, BUSINESS_RANGE, g), 2, "0")

    return F.when(
        text.rlike(BUSINESS_RANGE),
        F.struct(
            F.concat_ws(":", part(1), part(2)).alias("open_time"),
            F.concat_ws(":", part(3), part(4)).alias("close_time"),
        ),
    )
