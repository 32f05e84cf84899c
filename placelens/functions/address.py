"""US address parsing for map places.

Addresses look like ``Name, Street, City, ST 12345, United States``. The state code is only trusted
when it is followed by a five-digit ZIP and the country, so partial addresses give NULL parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two capital letters after ", " and before " <5 digits>, United States".
STATE_PATTERN = r", ([A-Z]{2}) [0-9]{5}, United States"
# Everything between the first comma and the comma that precedes the first state match.
LOCALITY_PATTERN = r"(?s)^[^,]*,(.*?), [A-Z]{2} [0-9]{5}, United States"


def state_code(address: Column) -> Column:
    return F.nullif(F.regexp_extract(address, STATE_PATTERN, 1), F.lit(""))


def first_segment(address: Column) -> Column:
    """Text before the first comma, or the whole address when it has none."""
    return F.substring_index(address, ",", 1)


def locality(address: Column) -> Column:
    return F.nullif(F.trim(F.regexp_extract(address, LOCALITY_PATTERN, 1)), F.lit(""))


def city(address: Column) -> Column:
    """Last comma-separated piece of the locality."""
    return F.nullif(F.trim(F.substring_index(locality(address), ",", -1)), F.lit(""))


def with_address_parts(df, address_col: str = "address"):
    a = F.col(address_col)
    return df.withColumns(
        {
            "state": state_code(a),
            "first_segment": first_segment(a),
            "locality": locality(a),
            "city": city(a),
        }
    )
