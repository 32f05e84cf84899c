"""Text helpers: token runs for lexicon scoring, and lengths in code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters and apostrophes.
TOKEN_PATTERN = r"[\p{L}']+"


def tokens(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def text_length(text: Column) -> Column:
    """Unicode code points; NULL text counts 0."""
    return F.char_length(F.coalesce(text, F.lit("")))
