"""Place and review features for the success model, and feature screening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.functions.text import text_length
from placelens.functions.timefn import epoch_ms_to_ntz
from placelens.operators.relational import ranked

AS_OF = "2021-10-01 00:00:00"


def category_relative_features(star: DataFrame) -> DataFrame:
    """Review share of the category maximum and rating deviation from the category mean.

    Category statistics come from one grouped aggregation joined back (a small table), not a
    window, so one very large category never becomes one task.
    """
    stats = star.groupBy("category_name").agg(
        F.max("num_of_reviews").alias("max_reviews"), F.avg("avg_rating").alias("category_mean")
    )
    j = star.join(stats, "category_name")
    share = F.when(F.col("max_reviews") != 0, F.col("num_of_reviews") / F.col("max_reviews"))
    return j.select(
        "gmap_id", "category_name", share.alias("review_share"), "category_mean",
        (F.col("avg_rating") - F.col("category_mean")).alias("rating_deviation"),
    )


def review_history_features(reviews: DataFrame, as_of: str = AS_OF) -> DataFrame:
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    r = reviews.where(F.col("time").isNotNull()).withColumn("ts", epoch_ms_to_ntz(F.col("time"))).where(F.col("ts") <= cutoff)
    agg = r.groupBy("gmap_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("ts").alias("first_review"), F.stddev_samp("rating").alias("rating_std")
    )
    age = F.timestamp_diff("DAY", F.col("first_review"), cutoff).cast("int")
    return agg.withColumn("age_days", age).select(
        "gmap_id", "reviews", "first_review", "age_days", "rating_std",
        F.when(F.col("age_days") != 0, F.col("reviews") * 365.25 / F.col("age_days")).alias("reviews_per_year"),
    )


def vote_features(business_reviews: DataFrame) -> DataFrame:
    length = text_length(F.col("text"))
    votes = F.col("useful") + F.col("funny") + F.col("cool")
    return business_reviews.select(
        "review_id",
        length.alias("text_length"),
        F.when(length != 0, F.col("useful") / length).alias("useful_per_char"),
        votes.alias("votes"),
        F.when(votes > 0, F.col("useful") / votes).alias("useful_share"),
    )


def attribute_pairs(items: DataFrame) -> DataFrame:
    """Distinct (gmap_id, attribute_type, attribute_value) with a value."""
    return items.where(F.col("attribute_value").isNotNull()).select("gmap_id", "attribute_type", "attribute_value").distinct()


def top_attribute_pairs(pairs: DataFrame, top_n: int) -> DataFrame:
    counts = pairs.groupBy("attribute_type", "attribute_value").agg(F.count(F.lit(1)).alias("places"))
    order = [F.col("places").desc(), F.col("attribute_type").asc(), F.col("attribute_value").asc()]
    return ranked(counts, order, top_n).withColumn(
        "pair_name", F.concat_ws(": ", "attribute_type", "attribute_value")
    )


def attribute_features(places: DataFrame, items: DataFrame, top_n: int = 10) -> DataFrame:
    """Attribute count and one-hot flags of the ``top_n`` most held attribute pairs, per place."""
    pairs = attribute_pairs(items)
    top = top_attribute_pairs(pairs, top_n)
    names = top.agg(F.array_sort(F.collect_list(F.struct("rank", "pair_name"))).alias("t")).select("t.pair_name").scalar()
    held = pairs.join(F.broadcast(top.select("attribute_type", "attribute_value", "pair_name")), ["attribute_type", "attribute_value"])
    held = held.groupBy("gmap_id").agg(F.collect_set("pair_name").alias("held"))
    counts = pairs.groupBy("gmap_id").agg(F.count(F.lit(1)).alias("attribute_count"))
    ids = places.select("gmap_id").distinct()
    # Subqueries cannot sit inside a lambda, so the top names are bound to a column first.
    base = ids.join(counts, "gmap_id", "left").join(held, "gmap_id", "left").withColumn("_names", names)
    flags = F.map_from_arrays(
        F.col("_names"), F.transform("_names", lambda n: F.coalesce(F.array_contains(F.col("held"), n), F.lit(False)))
    )
    return base.select(
        "gmap_id", F.coalesce("attribute_count", F.lit(0)).cast("bigint").alias("attribute_count"), flags.alias("flags")
    )


def attribute_ratings(items: DataFrame, current: DataFrame) -> DataFrame:
    pairs = attribute_pairs(items)
    return pairs.join(current.select("gmap_id", "avg_rating"), "gmap_id", "left").groupBy(
        "attribute_type", "attribute_value"
    ).agg(F.count(F.lit(1)).alias("places"), F.avg("avg_rating").alias("mean_rating"))


MODEL_FEATURES = [
    "latitude",
    "longitude",
    "attribute_count",
    "category_count",
    "hours_intervals",
    "median_household_income",
    "median_home_value",
    "county_population",
]


def place_feature_table(current: DataFrame, items: DataFrame, intervals: DataFrame, census: DataFrame, success: DataFrame) -> DataFrame:
    """One row per current place: label (success as 1/0) and the model's candidate features."""
    attr = attribute_pairs(items).groupBy("gmap_id").agg(F.count(F.lit(1)).alias("attribute_count"))
    hrs = intervals.groupBy("gmap_id").agg(F.count(F.lit(1)).alias("hours_intervals"))
    base = current.select(
        "gmap_id", "latitude", "longitude", "avg_rating", "categories", F.size("categories").alias("category_count")
    )
    return (
        base.join(success.select("gmap_id", F.col("success").cast("int").alias("label")), "gmap_id")
        .join(attr, "gmap_id", "left")
        .join(hrs, "gmap_id", "left")
        .join(census.select("gmap_id", "median_household_income", "median_home_value", "county_population"), "gmap_id", "left")
        .withColumns(
            {
                "attribute_count": F.coalesce("attribute_count", F.lit(0)),
                "hours_intervals": F.coalesce("hours_intervals", F.lit(0)),
            }
        )
    )


def screen_features(table: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Null rate, sample variance, label correlation and the largest absolute correlation with
    another feature, for every candidate feature, from a single aggregation."""
    def corr(a, b):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        return F.when(F.regr_count(y, x) >= 2, r)

    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(features):
        exprs += [
            F.count(F.col(f)).alias(f"nn_{i}"),
            F.var_samp(F.col(f).cast("double")).alias(f"var_{i}"),
            corr(f, label).alias(f"lab_{i}"),
        ]
        for j in range(i + 1, len(features)):
            exprs.append(corr(f, features[j]).alias(f"c_{i}_{j}"))
    agg = table.agg(*exprs)
    rows = []
    for i, f in enumerate(features):
        others = [F.abs(F.col(f"c_{min(i, j)}_{max(i, j)}")) for j in range(len(features)) if j != i]
        rows.append(
            F.struct(
                F.lit(f).alias("feature"),
                (1.0 - F.col(f"nn_{i}") / F.col("_rows")).alias("null_rate"),
                F.col(f"var_{i}").alias("variance"),
                F.col(f"lab_{i}").alias("label_corr"),
                F.greatest(*others).alias("max_other_corr"),
            )
        )
    return agg.select(F.inline(F.array(*rows)))
