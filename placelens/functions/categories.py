"""Category-list cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_category_list(items: Column) -> Column:
    """Trim U+0020 around each item; drop NULL, empty and any-case ``nan`` items. NULL list -> NULL."""
    trimmed = F.transform(items, lambda x: F.trim(x))
    return F.filter(trimmed, lambda x: x.isNotNull() & (x != "") & (F.lower(x) != "nan"))


def split_business_categories(text: Column) -> Column:
    """Comma-separated business categories, each trimmed of spaces, empty items dropped."""
    return F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")


def contains_keyword(items: Column, keywords: list[str]) -> Column:
    """True when any item, lower-cased, contains any keyword as a substring."""
    pattern = "|".join(keywords)
    return F.exists(items, lambda x: F.lower(x).rlike(pattern))


def filter_categories(df, col: str = "category_name", keywords: list[str] | None = None, ids: list[int] | None = None,
                      id_col: str = "category_id", whole_word: bool = False):
    """Keep rows whose category name contains a keyword (lower-case substring, or whole word when
    ``whole_word``), or whose id is listed."""
    cond = F.lit(False)
    if keywords:
        words = "|".join(keywords)
        pattern = rf"\b(?:{words})\b" if whole_word else words
        cond = cond | F.lower(F.col(col)).rlike(pattern)
    if ids:
        cond = cond | F.col(id_col).isin(*ids)
    return df.where(cond)


_QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_ITEM = rf"(?:None|np\.str_\(\s*{_QUOTED}\s*\)|{_QUOTED})"
_LIST = rf"(?s)^\s*(?:\[\s*(?:{_ITEM}(?:\s*,\s*{_ITEM})*+\s*,?\s*)?\]|{_ITEM})\s*$"


def _unquoted(item: Column) -> Column:
    """The text that a quoted list item stands for, its escapes resolved."""
    body = F.substring(item, F.lit(2), F.length(item) - 2)
    body = F.regexp_replace(body, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    body = F.regexp_replace(F.regexp_replace(body, r"\\'", "'"), r'(?<!\\)"', r'\\"')
    # White space that JSON wants escaped stands in the text as it is.
    body = F.replace(F.replace(F.replace(body, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")), F.lit("\t"), F.lit("\\t"))
    return F.get_json_object(F.concat(F.lit('{"x":"'), body, F.lit('"}')), "$.x")


def listed_categories(items: Column) -> Column:
    """Categories of a list whose only item is the text of a list, such as ``"['Bar', 'Cafe', None]"``.

    List items are ``None`` (left out) or quoted text, which ``np.str_(...)`` may hold. A text that is one
    such item counts as a list of it. Any other text is one category, commas and all.
    """
    text = F.get(items, F.lit(0))
    found = F.transform(F.regexp_extract_all(text, F.lit(_QUOTED), F.lit(0)), _unquoted)
    return F.when((F.size(items) == 1) & F.coalesce(text.rlike(_LIST), F.lit(False)), found).otherwise(items)
