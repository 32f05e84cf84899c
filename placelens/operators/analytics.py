"""Market analytics over places and reviews: rankings of categories, cities and places.

Reviews are always reduced to one row per place (a partial, map-side-combined aggregation) before
they meet category or location tables, so a place that draws a large share of all reviews costs
one row in the join, not a skewed partition.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.address import city as address_city
from placelens.functions.address import first_segment, state_code
from placelens.functions.categories import contains_keyword, split_business_categories
from placelens.operators.reviews import filter_unfavourable
from placelens.operators.places import place_categories
from placelens.operators.relational import ranked

FOOD_KEYWORDS = ["restaurant", "food", "bar", "cafe", "eatery", "diner", "bistro"]


def reviews_per_place(reviews: DataFrame, where: Column | None = None, key: str = "gmap_id", **aggs: Column) -> DataFrame:
    r = reviews.where(where) if where is not None else reviews
    measures = aggs or {"reviews": F.count(F.lit(1))}
    return r.groupBy(key).agg(*[c.alias(n) for n, c in measures.items()])


def rating_distribution(reviews: DataFrame, col: str = "rating") -> DataFrame:
    return reviews.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("reviews"))


def reviews_per_year(reviews_with_time: DataFrame) -> DataFrame:
    return reviews_with_time.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("reviews"))


def reviews_per_month(reviews_with_time: DataFrame) -> DataFrame:
    """Monthly counts by month end, every month from the first to the last present (gaps are 0)."""
    counts = (
        reviews_with_time.where(F.col("month_end").isNotNull())
        .groupBy("month_end")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    bounds = counts.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    calendar = bounds.select(
        F.explode(
            F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))
        ).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    return calendar.join(counts, "month_end", "left").select(
        "month_end", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")
    )


def top_categories_by_count(current: DataFrame, k: int = 10) -> DataFrame:
    per_cat = place_categories(current).groupBy("category_name").agg(F.count_distinct("gmap_id").alias("places"))
    return ranked(per_cat, [F.col("places").desc(), F.col("category_name").asc()], k).select(
        "rank", "category_name", "places"
    )


def top_categories_by_rating(current: DataFrame, k: int = 10) -> DataFrame:
    rated = current.where(F.col("avg_rating").isNotNull())
    per_cat = rated.select(F.explode("categories").alias("category_name"), "avg_rating")
    # Summed as whole numbers of a millionth, equal means are equal whatever the order of the rows.
    total = F.sum(F.round(F.col("avg_rating") * 1_000_000).cast("long"))
    agg = per_cat.groupBy("category_name").agg(
        (total / F.count(F.lit(1)) / 1_000_000).alias("mean_rating"), F.count(F.lit(1)).alias("places")
    )
    return ranked(agg, [F.col("mean_rating").desc(), F.col("category_name").asc()], k).select(
        "rank", "category_name", "mean_rating", "places"
    )


def top_food_places(current: DataFrame, reviews: DataFrame, k: int = 10, keywords: list[str] | None = None) -> DataFrame:
    food = current.where(contains_keyword(F.col("categories"), keywords or FOOD_KEYWORDS)).select(
        "gmap_id", first_segment(F.col("address")).alias("first_segment")
    ).where(F.col("first_segment").isNotNull())
    counts = reviews_per_place(reviews)
    per_seg = food.join(counts, "gmap_id").groupBy("first_segment").agg(F.sum("reviews").alias("reviews"))
    return ranked(per_seg, [F.col("reviews").desc(), F.col("first_segment").asc()], k).select(
        "rank", "first_segment", "reviews"
    )


def review_density_by_city(current: DataFrame, reviews: DataFrame, state: str = "NJ", k: int = 10) -> DataFrame:
    """Reviews per restaurant in each city of one state; cities without reviews are absent."""
    restaurants = current.where(
        (state_code(F.col("address")) == state) & contains_keyword(F.col("categories"), ["restaurant"])
    ).select("gmap_id", address_city(F.col("address")).alias("city")).where(F.col("city").isNotNull())
    counts = reviews_per_place(reviews)
    per_city = (
        restaurants.join(counts, "gmap_id", "left")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("restaurants"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"))
        .where(F.col("reviews") > 0)
        .withColumn("density", F.col("reviews") / F.col("restaurants"))
    )
    return ranked(per_city, [F.col("density").desc(), F.col("city").asc()], k).select(
        "rank", "city", "restaurants", "reviews", "density"
    )


def restaurant_businesses(businesses: DataFrame) -> DataFrame:
    """Businesses listing the exact category 'Restaurants', with a trimmed, non-empty city."""
    return (
        businesses.where(F.array_contains(split_business_categories(F.col("categories")), "Restaurants"))
        .select("business_id", F.trim("city").alias("city"))
        .where(F.col("city").isNotNull() & (F.col("city") != ""))
    )


def city_review_stats(businesses: DataFrame, business_reviews: DataFrame) -> DataFrame:
    per_business = business_reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars_sum")
    )
    return (
        restaurant_businesses(businesses)
        .join(per_business, "business_id")
        .groupBy("city")
        .agg(F.sum("n").alias("reviews"), F.sum("stars_sum").alias("stars_sum"))
        .withColumn("mean_stars", F.col("stars_sum") / F.col("reviews"))
    )


def top_cities_by_reviews(businesses: DataFrame, business_reviews: DataFrame, k: int = 10) -> DataFrame:
    stats = city_review_stats(businesses, business_reviews)
    return ranked(stats, [F.col("reviews").desc(), F.col("city").asc()], k).select("rank", "city", "reviews")


def cities_by_rating(businesses: DataFrame, business_reviews: DataFrame, k: int = 10, ascending: bool = False) -> DataFrame:
    stats = city_review_stats(businesses, business_reviews)
    m = F.col("mean_stars").asc() if ascending else F.col("mean_stars").desc()
    return ranked(stats, [m, F.col("city").asc()], k).select("rank", "city", "mean_stars", "reviews")


def unfavourable_categories(
    current: DataFrame, reviews: DataFrame, k: int = 10, offset: int = 0, label_col: str | None = None
) -> DataFrame:
    """Categories by count of reviews rated 3 or less, or with ``label_col`` by those labelled negative or
    neutral; each review counts once per category of its place."""
    counts = reviews_per_place(filter_unfavourable(reviews, label_col=label_col))
    per_cat = (
        place_categories(current)
        .join(counts, "gmap_id")
        .groupBy("category_name")
        .agg(F.sum("reviews").alias("unfavourable"))
    )
    return ranked(per_cat, [F.col("unfavourable").desc(), F.col("category_name").asc()], k, offset).select(
        "rank", "category_name", "unfavourable"
    )


def category_trends(current: DataFrame, reviews_with_time: DataFrame) -> DataFrame:
    """Least-squares slope of yearly review counts per category, missing years counting 0.

    With x = year - first_year over n = last - first + 1 years, the zero years add nothing to
    sum(y) or sum(x*y), and sum(x), sum(x^2) have closed forms, so no calendar rows are built.
    """
    per_place_year = (
        reviews_with_time.where(F.col("year").isNotNull())
        .groupBy("gmap_id", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_cat_year = (
        place_categories(current)
        .join(per_place_year, "gmap_id")
        .groupBy("category_name", "year")
        .agg(F.sum("n").cast("double").alias("y"))
    )
    stats = per_cat_year.groupBy("category_name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("year")).alias("sxy_raw"),
    )
    n = (F.col("last_year") - F.col("first_year") + 1).cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    sxy = F.col("sxy_raw") - F.col("first_year") * F.col("sy")
    slope = F.when(n >= 2, (n * sxy - sx * F.col("sy")) / (n * sxx - sx * sx))
    return stats.select(
        "category_name",
        "first_year",
        "last_year",
        n.cast("int").alias("years"),
        slope.alias("slope"),
    ).withColumn(
        "trend",
        F.when(F.col("slope") > 0, "growing").when(F.col("slope") < 0, "declining").otherwise("flat"),
    )


def owner_response_rate(reviews_with_state_year: DataFrame) -> DataFrame:
    """Per state and year: reviews, reviews with an owner reply, the reply rate, and the median
    reply delay in hours (exact, interpolated; replies dated before the review are left out of
    the delay)."""
    from placelens.operators.quantiles import exact_quantiles

    r = reviews_with_state_year.where(F.col("state").isNotNull() & F.col("year").isNotNull())
    replied = F.col("resp").isNotNull() & F.col("resp.text").isNotNull()
    counts = r.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(replied).alias("replied")
    )
    delays = r.where(replied & (F.col("resp.time") >= F.col("time"))).select(
        "state", "year", ((F.col("resp.time") - F.col("time")) / 3_600_000.0).alias("value")
    )
    med = exact_quantiles(delays, ["state", "year"], [0.5]).select("state", "year", F.col("q")[0].alias("median_reply_hours"))
    return counts.join(med, ["state", "year"], "left").select(
        "state", "year", "reviews", "replied", (F.col("replied") / F.col("reviews")).alias("reply_rate"), "median_reply_hours"
    )


def reviewer_concentration(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active reviewers: reviews, share of all reviews, and the cumulative share of
    the top ranks, to size how much a few users weigh in every review measure."""
    per_user = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    total = reviews.select(F.count(F.lit(1))).scalar()
    top = ranked(per_user, [F.col("reviews").desc(), F.col("user_id").asc()], k)
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return top.select(
        "rank", "user_id", "reviews",
        (F.col("reviews") / total).alias("share"),
        (F.sum("reviews").over(w) / total).alias("cumulative_share"),
    )


#: Mean radius of the earth in kilometres.
EARTH_KM = 6371.0088


def nearby_competitors(current: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """For each restaurant, the others within ``radius_km``: how many, how many that share a category, the
    nearest, and their mean rating.

    Points on the sphere fall into cubes as wide as the radius, so neighbours are in the same cube or one
    that touches it, also across the poles and the date line. Each restaurant meets only those.
    """
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    usable &= ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = current.where(usable & contains_keyword(F.col("categories"), ["restaurant"])).select(
        "gmap_id",
        "categories",
        "avg_rating",
        (EARTH_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_KM * F.sin(lat)).alias("z"),
    )
    cube = [F.floor(F.col(axis) / radius_km) for axis in "xyz"]
    around = F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(cube, ds, ("i", "j", "k"))]) for ds in product((-1, 0, 1), repeat=3)])
    mine = places.select("*", F.inline(around))
    theirs = places.select(
        F.col("gmap_id").alias("other"), F.col("categories").alias("their_categories"), F.col("avg_rating").alias("rating"),
        *[F.col(axis).alias(f"their_{axis}") for axis in "xyz"], *[c.alias(n) for c, n in zip(cube, ("i", "j", "k"))],
    )
    straight = F.sqrt(sum(((F.col(axis) - F.col(f"their_{axis}")) ** 2 for axis in "xyz"), F.lit(0.0)))
    distance = 2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0)))
    near = (
        mine.join(theirs, ["i", "j", "k"])
        .where(F.col("gmap_id") != F.col("other"))
        .withColumn("km", distance)
        .where(F.col("km") <= radius_km)
        .groupBy("gmap_id")
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.count_if(F.arrays_overlap("categories", "their_categories")).alias("same_kind"),
            F.min("km").alias("nearest_km"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    return places.select("gmap_id").join(near, "gmap_id", "left").select(
        "gmap_id",
        F.coalesce("restaurants", F.lit(0)).alias("restaurants"),
        F.coalesce("same_kind", F.lit(0)).alias("same_kind"),
        "nearest_km",
        "mean_rating",
    )
