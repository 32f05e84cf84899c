"""Census jobs: population payloads, state density, county rankings and place enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import census as C
from placelens.operators.places import current_places
from placelens.session import job_path
from placelens.sources.sinks import export_csv
from placelens.sources.tables import read_table


def county_population_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return C.county_population_ranking(read_table(spark, folder, "county_census"))


def enrich_places_with_census(spark: SparkSession, folder: str) -> DataFrame:
    return C.enrich_with_census(
        current_places(read_table(spark, folder, "places")),
        read_table(spark, folder, "city_counties"),
        read_table(spark, folder, "county_census"),
    )


def location_demand_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return C.location_demand_by_county(
        current_places(read_table(spark, folder, "places")),
        read_table(spark, folder, "place_reviews"),
        read_table(spark, folder, "city_counties"),
        read_table(spark, folder, "county_census"),
    )


def census_state_density(spark: SparkSession, folder: str) -> DataFrame:
    """State population density in people per square mile, ranked and exported as one CSV."""
    ranked = C.state_density(read_table(spark, folder, "census_payloads"), read_table(spark, folder, "land_areas")).orderBy(
        F.col("density").desc_nulls_last(), F.col("name").asc()
    )
    export_csv(ranked, job_path(spark, folder, "exports", "state_density_people_per_sq_mile"))
    return ranked
