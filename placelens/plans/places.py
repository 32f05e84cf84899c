"""Place normalisation jobs: flat sites, category and attribute dimensions and bridges, hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.address import with_address_parts
from placelens.operators import analytics
from placelens.operators import places as P
from placelens.operators.relational import encode_with_dimension
from placelens.session import job_path
from placelens.sources.sinks import publish_overwrite
from placelens.sources.tables import read_table


def _places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def place_sites(spark: SparkSession, folder: str) -> DataFrame:
    return P.place_sites(_places(spark, folder))


def place_category_items(spark: SparkSession, folder: str) -> DataFrame:
    return P.category_items(_places(spark, folder))


def place_category_dim(spark: SparkSession, folder: str) -> DataFrame:
    return P.category_tables(_places(spark, folder))[0]


def place_category_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return P.category_tables(_places(spark, folder))[1]


def place_attribute_items(spark: SparkSession, folder: str) -> DataFrame:
    return P.attribute_items(_places(spark, folder))


def attribute_type_dim(spark: SparkSession, folder: str) -> DataFrame:
    return P.attribute_tables(_places(spark, folder))[0]


def attribute_value_dim(spark: SparkSession, folder: str) -> DataFrame:
    return P.attribute_tables(_places(spark, folder))[1]


def place_attribute_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return P.attribute_tables(_places(spark, folder))[2]


def place_opening_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return P.opening_intervals(_places(spark, folder))


def place_hours(spark: SparkSession, folder: str) -> DataFrame:
    return P.weekly_schedule(P.opening_intervals(_places(spark, folder)))


def place_hours_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return P.hours_rejects(_places(spark, folder))


def current_places(spark: SparkSession, folder: str) -> DataFrame:
    return P.current_places(_places(spark, folder))


def place_category_star(spark: SparkSession, folder: str) -> DataFrame:
    return P.place_category_star(_places(spark, folder))


def address_parts(spark: SparkSession, folder: str) -> DataFrame:
    return with_address_parts(_places(spark, folder).select("gmap_id", "address")).select(
        "gmap_id", "address", "state", "first_segment", "locality", "city"
    )


def filter_places_by_address_state(spark: SparkSession, folder: str, code: str = "NJ") -> DataFrame:
    from placelens.functions.address import state_code

    p = _places(spark, folder)
    return p.where(state_code(F.col("address")) == code).select(
        "gmap_id", "name", "address", "avg_rating", "num_of_reviews"
    )


def publish_place_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven normalised place tables; each bridge is encoded against its written dimension."""
    places = _places(spark, folder)
    counts = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        table = publish_overwrite(df, name, job_path(spark, folder, "warehouse", name))
        counts.append((name, table.count()))
        return table

    publish("place_sites", P.place_sites(places))
    cat_dim = publish("place_category_dim", P.category_tables(places)[0])
    publish("place_category_bridge", encode_with_dimension(P.category_items(places), cat_dim, "category_name", "category_id"))
    items = P.attribute_items(places)
    type_dim, value_dim, _ = P.attribute_tables(places)
    types = publish("attribute_type_dim", type_dim)
    values = publish("attribute_value_dim", value_dim)
    bridge = (
        items.where(F.col("attribute_value").isNotNull())
        .join(types, "attribute_type")
        .join(values, "attribute_value")
        .select("gmap_id", "attribute_type_id", "attribute_value_id")
    )
    publish("place_attribute_bridge", bridge)
    publish("place_hours", P.weekly_schedule(P.opening_intervals(places)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def nearby_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """The competition within five kilometres of every restaurant."""
    return analytics.nearby_competitors(P.current_places(_places(spark, folder)))
