"""Satisfaction and growth indicators: CSAT, year-on-year growth, NPS from stars, success labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def csat(reviews: DataFrame, by: list[str], rating: str = "rating") -> DataFrame:
    """Percent of rated reviews with 4 or 5 stars, per group."""
    r = F.col(rating)
    return (
        reviews.where(r.isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("rated"), F.count_if(r.isin(4, 5)).alias("positive"))
        .withColumn("csat", 100.0 * F.col("positive") / F.col("rated"))
    )


def review_growth(yearly: DataFrame, target: float = 10.0) -> DataFrame:
    """Year-on-year percent change of ``reviews``; ``target_met`` when strictly above ``target``."""
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("reviews").alias("previous"))
    growth = F.when(
        F.col("previous").isNotNull(), 100.0 * (F.col("reviews") - F.col("previous")) / F.col("previous")
    )
    return (
        yearly.join(prev, "year", "left")
        .withColumn("growth_pct", growth)
        .withColumn("target_met", F.when(F.col("growth_pct").isNotNull(), F.col("growth_pct") > F.lit(target)))
        .select("year", "reviews", "previous", "growth_pct", "target_met")
    )


def nps(reviews: DataFrame, by: list[str], promoters=(5,), detractors=(1, 2, 3), rating: str = "rating") -> DataFrame:
    """Percent promoters minus percent detractors over rated reviews."""
    r = F.col(rating)
    return (
        reviews.where(r.isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.count_if(r.isin(*promoters)).alias("promoters"),
            F.count_if(r.isin(*detractors)).alias("detractors"),
        )
        .withColumn("nps", 100.0 * (F.col("promoters") - F.col("detractors")) / F.col("answers"))
    )


def success_label(current: DataFrame, rating: float = 4.0, reviews: int = 50) -> DataFrame:
    ok = (F.col("avg_rating") >= rating) & (F.col("num_of_reviews") >= reviews)
    return current.select("gmap_id", "avg_rating", "num_of_reviews", F.coalesce(ok, F.lit(False)).alias("success"))


def success_label_top_quartile(current: DataFrame) -> DataFrame:
    """Both rating and review count at or above their 75th percentile (linear interpolation)."""
    from placelens.operators.quantiles import exact_quantiles

    long = current.select(
        F.inline(
            F.array(
                F.struct(F.lit("r").alias("k"), F.col("avg_rating").cast("double").alias("value")),
                F.struct(F.lit("n").alias("k"), F.col("num_of_reviews").cast("double").alias("value")),
            )
        )
    )
    qs = exact_quantiles(long, ["k"], [0.75])
    r75 = qs.where(F.col("k") == "r").select(F.col("q")[0]).scalar()
    n75 = qs.where(F.col("k") == "n").select(F.col("q")[0]).scalar()
    ok = (F.col("avg_rating") >= r75) & (F.col("num_of_reviews") >= n75)
    return current.select("gmap_id", r75.alias("r75"), n75.alias("n75"), F.coalesce(ok, F.lit(False)).alias("success"))
