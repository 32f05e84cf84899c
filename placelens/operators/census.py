"""Census payloads and demographic enrichment of places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelens.functions.address import city as address_city
from placelens.functions.address import state_code
from placelens.functions.categories import contains_keyword
from placelens.operators.relational import ranked


def whole_number(text: Column) -> Column:
    """Digits-only text as bigint; anything else (NULL, 'N/A', signs, decimals) gives NULL."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def header_rows(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Explode JSON array-of-arrays payloads (first row = header) into one map per data row.

    Adds ``row_no`` (1-based data row) and ``fields`` (map header -> value) to each payload's
    other columns.
    """
    arr = F.from_json(F.col(payload_col), "array<array<string>>")
    with_arr = payloads.withColumn("_arr", arr)
    rows = with_arr.select(
        *[c for c in payloads.columns if c != payload_col],
        F.col("_arr")[0].alias("_header"),
        F.posexplode(F.slice("_arr", 2, F.greatest(F.size("_arr") - 1, F.lit(0)))).alias("row_no", "_row"),
    )
    return rows.select(
        *[c for c in payloads.columns if c != payload_col],
        (F.col("row_no") + 1).alias("row_no"),
        F.map_from_arrays(F.col("_header"), F.col("_row")).alias("fields"),
    )


def population_rows(payloads: DataFrame) -> DataFrame:
    """(geography, state_fips, county_fips, name, population, fetched_at) per area row of each payload."""
    r = header_rows(payloads)
    f = F.col("fields")
    return r.select(
        "geography",
        f["state"].alias("state_fips"),
        F.when(F.col("geography") == "county", f["county"]).alias("county_fips"),
        f["NAME"].alias("name"),
        whole_number(f["P1_001N"]).alias("population"),
        "fetched_at",
    )


def latest_per_area(rows: DataFrame) -> DataFrame:
    """Keep each area's row from the latest payload that contains it."""
    keys = ["geography", "state_fips", "county_fips"]
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct("name", "population", "fetched_at"), "fetched_at").alias("r")
    ).select(*keys, "r.name", "r.population", "r.fetched_at")


def state_density(payloads: DataFrame, land_areas: DataFrame) -> DataFrame:
    """Density of each state row of the latest state payload, people per square mile."""
    latest = payloads.where(F.col("geography") == "state").agg(
        F.max_by(F.struct("payload", "fetched_at", "geography"), "fetched_at").alias("p")
    ).select("p.payload", "p.fetched_at", "p.geography")
    rows = header_rows(latest).select(
        "row_no", F.col("fields")["NAME"].alias("name"), whole_number(F.col("fields")["P1_001N"]).alias("population")
    )
    joined = rows.join(land_areas.select("name", "land_area"), "name", "left")
    density = F.when(F.col("land_area") != 0, F.col("population") / F.col("land_area"))
    return joined.select("name", "population", "land_area", density.alias("density"))


def county_population_ranking(census: DataFrame) -> DataFrame:
    name = F.col("county_name")
    has_suffix = name.contains(", ")
    county = F.when(has_suffix, F.regexp_extract(name, r"^(.*), (.*)$", 1)).otherwise(name)
    state_name = F.when(has_suffix, F.regexp_extract(name, r"^(.*), (.*)$", 2))
    base = census.select(
        "state_fips", "county_fips", county.alias("county"), state_name.alias("state_name"),
        F.col("total_population").alias("population"),
    )
    order = [F.col("population").desc_nulls_last(), F.col("state_fips").asc(), F.col("county_fips").asc()]
    return ranked(base, order).select("rank", "state_fips", "county_fips", "county", "state_name", "population")


def _available(c: str) -> Column:
    return F.when(F.col(c) >= 0, F.col(c))


def enrich_with_census(current: DataFrame, city_counties: DataFrame, census: DataFrame) -> DataFrame:
    """Attach county income, home value and population to places through their address city."""
    places = current.select(
        "gmap_id", state_code(F.col("address")).alias("state"), address_city(F.col("address")).alias("city")
    )
    lookup = city_counties.select("state", "city", "state_fips", "county_fips").dropDuplicates(["state", "city"])
    county = census.select(
        "state_fips", "county_fips",
        _available("median_household_income").alias("median_household_income"),
        _available("median_home_value").alias("median_home_value"),
        F.col("total_population").alias("county_population"),
    ).dropDuplicates(["state_fips", "county_fips"])
    return (
        places.join(lookup, ["state", "city"], "left")
        .join(county, ["state_fips", "county_fips"], "left")
        .select(
            "gmap_id", "state", "city", "state_fips", "county_fips",
            "median_household_income", "median_home_value", "county_population",
        )
    )


def location_demand_by_county(current: DataFrame, reviews: DataFrame, city_counties: DataFrame, census: DataFrame) -> DataFrame:
    restaurants = current.where(contains_keyword(F.col("categories"), ["restaurant"]))
    placed = enrich_with_census(restaurants, city_counties, census).where(F.col("county_fips").isNotNull())
    per_place = reviews.groupBy("gmap_id").agg(F.count(F.lit(1)).alias("n"))
    per_county = (
        placed.join(per_place, "gmap_id", "left")
        .groupBy("state_fips", "county_fips")
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
            F.first("county_population", ignorenulls=True).alias("population"),
            F.first("median_household_income", ignorenulls=True).alias("median_household_income"),
        )
    )
    out = per_county.withColumns(
        {
            "reviews_per_restaurant": F.col("reviews") / F.col("restaurants"),
            "restaurants_per_10k": F.when(F.col("population") > 0, 10000.0 * F.col("restaurants") / F.col("population")),
        }
    )
    order = [F.col("reviews_per_restaurant").desc(), F.col("state_fips").asc(), F.col("county_fips").asc()]
    return ranked(out, order).select(
        "rank", "state_fips", "county_fips", "restaurants", "reviews", "reviews_per_restaurant",
        "population", "restaurants_per_10k", "median_household_income",
    )
