"""Path helpers for landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATE_FOLDER_PATTERN = r"(?:^|/)review-([^/]+)/"


def state_from_path(path: Column) -> Column:
    """US state from the ``review-<State_Name>`` folder component, underscores as spaces."""
    name = F.regexp_extract(path, STATE_FOLDER_PATTERN, 1)
    return F.when(name != "", F.regexp_replace(name, "_", " "))


def folder(path: Column) -> Column:
    """Path up to (without) its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def extension(path: Column) -> Column:
    return F.lower(F.substring_index(path, ".", -1))
