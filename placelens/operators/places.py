"""Normalisation of raw map place records into relational tables.

Raw places carry nested columns: ``category`` (list of names), ``MISC`` (a struct, or a map, of
attribute lists keyed by attribute type) and ``hours`` (``[day, text]`` pairs). These jobs turn them
into a flat site table, category and attribute dimensions with dense ids, their bridges, and a
weekly schedule, using generators (``explode``/``inline``) and higher-order functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from placelens.functions import hours as H
from placelens.functions.categories import clean_category_list
from placelens.operators.relational import assign_ids, assign_ids_within, encode_with_dimension

SITE_COLUMNS = ["gmap_id", "name", "address", "latitude", "longitude", "avg_rating", "num_of_reviews", "url"]


def place_sites(places: DataFrame) -> DataFrame:
    """Each raw row without its nested and status columns; repeats kept."""
    return places.select(*SITE_COLUMNS)


def category_items(places: DataFrame) -> DataFrame:
    """One row per cleaned category item of each place row (duplicates kept)."""
    return places.select("gmap_id", F.explode(clean_category_list(F.col("category"))).alias("category_name"))


def category_tables(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension, bridge): dense ids in binary order, and the place-category bridge."""
    items = category_items(places)
    dim = assign_ids(items, "category_name", "category_id")
    bridge = encode_with_dimension(items, dim, "category_name", "category_id")
    return dim, bridge


def _attribute_entries(misc_type, col: str = "MISC"):
    """array<struct<attribute_type, values>> for a MISC column that is a struct or a map."""
    if isinstance(misc_type, StructType):
        return F.array(
            *[
                F.struct(F.lit(f.name).alias("attribute_type"), F.col(col)[f.name].alias("values"))
                for f in misc_type.fields
            ]
        )
    if isinstance(misc_type, MapType):
        return F.transform(
            F.map_entries(F.col(col)),
            lambda e: F.struct(e["key"].alias("attribute_type"), e["value"].alias("values")),
        )
    raise TypeError(f"MISC must be a struct or a map of lists, not {misc_type.simpleString()}")


def attribute_items(places: DataFrame, col: str = "MISC") -> DataFrame:
    """(gmap_id, attribute_type, attribute_value) for every element of every non-empty MISC list."""
    entries = F.filter(
        _attribute_entries(places.schema[col].dataType, col), lambda e: F.size(e["values"]) > 0
    )
    per_type = places.where(F.col(col).isNotNull()).select("gmap_id", F.inline(entries))
    return per_type.select(
        "gmap_id", "attribute_type", F.explode("values").alias("attribute_value")
    )


def attribute_tables(places: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(type dimension, value dimension, bridge). Value ids are global across types."""
    items = attribute_items(places)
    stacked = items.select(
        F.inline(
            F.array(
                F.struct(F.lit("type").alias("kind"), F.col("attribute_type").alias("name")),
                F.struct(F.lit("value").alias("kind"), F.col("attribute_value").alias("name")),
            )
        )
    )
    ids = assign_ids_within(stacked, "kind", "name", "id")
    types = ids.where(F.col("kind") == "type").select(F.col("name").alias("attribute_type"), F.col("id").alias("attribute_type_id"))
    values = ids.where(F.col("kind") == "value").select(F.col("name").alias("attribute_value"), F.col("id").alias("attribute_value_id"))
    bridge = (
        items.where(F.col("attribute_value").isNotNull())
        .join(types, "attribute_type")
        .join(values, "attribute_value")
        .select("gmap_id", "attribute_type_id", "attribute_value_id")
    )
    return types, values, bridge


def _hours_entries(places: DataFrame) -> DataFrame:
    return places.where(F.col("hours").isNotNull()).select("gmap_id", F.explode("hours").alias("entry"))


def opening_intervals(places: DataFrame) -> DataFrame:
    """(gmap_id, day, open_time, close_time) on a 24-hour clock, one row per parseable entry."""
    e = _hours_entries(places)
    pairs = e.where((F.size("entry") == 2) & F.get("entry", 1).isNotNull())
    parsed = pairs.select(
        "gmap_id", F.get("entry", 0).alias("day"), H.interval(F.get("entry", 1)).alias("iv")
    ).where(F.col("iv").isNotNull())
    return parsed.select("gmap_id", "day", "iv.open_time", "iv.close_time")


def hours_rejects(places: DataFrame) -> DataFrame:
    """Entries that give no interval and whose text is not 'closed': wrong arity, NULL text, or
    text off the grammar. ``day`` is the first item and ``text`` the second (NULL when missing)."""
    e = _hours_entries(places)
    text = F.get("entry", 1)
    ok_pair = F.coalesce(F.size("entry") == 2, F.lit(False)) & text.isNotNull()
    gives_interval = ok_pair & H.interval(text).isNotNull()
    closed = F.coalesce(H.is_closed(text), F.lit(False))
    return e.where(~gives_interval & ~closed).select("gmap_id", F.get("entry", 0).alias("day"), text.alias("text"))


def weekly_schedule(intervals: DataFrame, key: str = "gmap_id") -> DataFrame:
    """One row per place and interval, with the days sharing it sorted and joined by ', '.

    Days are counted first (combined map-side), so each group gathers at most its distinct days
    with their multiplicities, however often a place row repeats; repeats still show in the text.
    """
    per_day = intervals.groupBy(key, "open_time", "close_time", "day").agg(F.count(F.lit(1)).alias("n"))
    days = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("day", "n"))), lambda d: F.array_repeat(d["day"], d["n"].cast("int"))))
    return per_day.groupBy(key, "open_time", "close_time").agg(F.concat_ws(", ", days).alias("days")).select(
        key, "days", "open_time", "close_time"
    )


def current_places(places: DataFrame) -> DataFrame:
    """One row per gmap_id from its latest snapshot, plus all its cleaned categories.

    The snapshot with most reviews wins, then highest rating (NULL lowest), then least address and
    name (NULL last). One hash aggregation: ``min_by`` over a struct sort key, so each place's
    snapshots never need a sort or a second pass.
    """
    sort_key = F.struct(
        F.col("num_of_reviews").isNull(),
        -F.col("num_of_reviews"),
        F.col("avg_rating").isNull(),
        -F.col("avg_rating"),
        F.col("address").isNull(),
        F.col("address"),
        F.col("name").isNull(),
        F.col("name"),
        F.col("latitude"),
        F.col("longitude"),
    )
    chosen = F.struct("name", "address", "latitude", "longitude", "avg_rating", "num_of_reviews")
    snapshots = places.groupBy("gmap_id").agg(
        F.min_by(chosen, sort_key).alias("c"), F.count(F.lit(1)).alias("snapshot_rows")
    )
    # Category sets over exploded items: collect_set de-duplicates map-side, so a place repeated
    # many times never builds a long list; each set is bounded by the place's distinct categories.
    cats = (
        category_items(places)
        .groupBy("gmap_id")
        .agg(F.array_sort(F.collect_set("category_name")).alias("categories"))
    )
    return snapshots.join(cats, "gmap_id", "left").select(
        "gmap_id", "c.name", "c.address", "c.latitude", "c.longitude", "c.avg_rating", "c.num_of_reviews",
        F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"), "snapshot_rows",
    )


def place_categories(current: DataFrame) -> DataFrame:
    """(gmap_id, category_name) pairs of current places: one per distinct category of a place."""
    return current.select("gmap_id", F.explode("categories").alias("category_name"))


def place_category_star(places: DataFrame) -> DataFrame:
    """Places joined to category names and ids; one row per distinct place and category."""
    current = current_places(places)
    dim, _ = category_tables(places)
    pairs = current.select(
        "gmap_id", "name", "avg_rating", "num_of_reviews", F.explode("categories").alias("category_name")
    )
    return pairs.join(dim, "category_name").select(
        "gmap_id", "category_name", "category_id", "name", "avg_rating", "num_of_reviews"
    )


def normalize_places(places: DataFrame) -> dict[str, DataFrame]:
    """All seven published tables, from one input so dimensions and bridges agree."""
    cat_dim, cat_bridge = category_tables(places)
    types, values, attr_bridge = attribute_tables(places)
    return {
        "place_sites": place_sites(places),
        "place_category_dim": cat_dim,
        "place_category_bridge": cat_bridge,
        "attribute_type_dim": types,
        "attribute_value_dim": values,
        "place_attribute_bridge": attr_bridge,
        "place_hours": weekly_schedule(opening_intervals(places)),
    }
