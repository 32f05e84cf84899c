"""Review jobs: tagging, de-duplication, time series, rankings, satisfaction indicators, sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.functions.address import state_code
from placelens.operators import analytics as A
from placelens.operators import kpi as K
from placelens.operators import reviews as R
from placelens.operators import sentiment as S
from placelens.operators.census import state_density
from placelens.operators.forecast import category_demand
from placelens.operators.places import current_places
from placelens.operators.openings import opening_ranks
from placelens.operators.star import business_dimension, review_facts
from placelens.operators.text_model import favourable, train_favourable
from placelens.session import job_path
from placelens.sources.releases import Release
from placelens.sources.tables import read_table


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "place_reviews")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_places(read_table(spark, folder, "places"))


def tag_review_state(spark: SparkSession, folder: str) -> DataFrame:
    return R.tag_state(_reviews(spark, folder)).select("user_id", "gmap_id", "time", "rating", "source_file", "state")


def repeated_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.repeated_rows(_reviews(spark, folder))


def distinct_place_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated reviews, written to the shared output folder and read back."""
    dst = job_path(spark, folder, "tables", "distinct_place_reviews")
    R.distinct_reviews(_reviews(spark, folder)).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def scope_reviews_to_state(spark: SparkSession, folder: str, code: str = "NJ") -> DataFrame:
    places = read_table(spark, folder, "places")
    in_state = places.where(state_code(F.col("address")) == code).select("gmap_id")
    return _reviews(spark, folder).join(in_state, "gmap_id", "left_semi").select(
        "user_id", "gmap_id", "time", "rating", "text"
    )


def business_review_dates(spark: SparkSession, folder: str) -> DataFrame:
    br = read_table(spark, folder, "business_reviews")
    return R.with_business_dates(br).select("review_id", "review_time", "year", "month_end")


def union_review_sources(spark: SparkSession, folder: str) -> DataFrame:
    return R.union_sources(_reviews(spark, folder), read_table(spark, folder, "business_reviews"))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.rating_distribution(_reviews(spark, folder))


def reviews_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.reviews_per_year(R.with_review_time(_reviews(spark, folder).select("time")))


def reviews_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.reviews_per_month(R.with_review_time(_reviews(spark, folder).select("time")))


def top_categories_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_categories_by_count(_current(spark, folder))


def top_categories_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_categories_by_rating(_current(spark, folder))


def top_food_places(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_food_places(_current(spark, folder), _reviews(spark, folder))


def review_density_by_city(spark: SparkSession, folder: str, state: str = "NJ") -> DataFrame:
    return A.review_density_by_city(_current(spark, folder), _reviews(spark, folder), state)


def top_cities_by_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_cities_by_reviews(read_table(spark, folder, "businesses"), read_table(spark, folder, "business_reviews"))


def cities_by_rating_best(spark: SparkSession, folder: str) -> DataFrame:
    return A.cities_by_rating(read_table(spark, folder, "businesses"), read_table(spark, folder, "business_reviews"))


def cities_by_rating_worst(spark: SparkSession, folder: str) -> DataFrame:
    return A.cities_by_rating(
        read_table(spark, folder, "businesses"), read_table(spark, folder, "business_reviews"), ascending=True
    )


def unfavourable_categories(spark: SparkSession, folder: str) -> DataFrame:
    return A.unfavourable_categories(_current(spark, folder), _reviews(spark, folder))


def unfavourable_categories_runners_up(spark: SparkSession, folder: str) -> DataFrame:
    return A.unfavourable_categories(_current(spark, folder), _reviews(spark, folder), k=10, offset=1)


def csat_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    r = R.with_review_time(R.tag_state(_reviews(spark, folder)))
    r = r.where(F.col("state").isNotNull() & F.col("year").isNotNull())
    return K.csat(r, ["state", "year"]).select("state", "year", "rated", "positive", "csat")


def review_growth_by_year(spark: SparkSession, folder: str, target: float = 10.0) -> DataFrame:
    m = R.with_review_time(_reviews(spark, folder).select("time")).select("year")
    b = R.with_business_dates(read_table(spark, folder, "business_reviews").select("date")).select("year")
    yearly = (
        m.unionByName(b).where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("reviews"))
    )
    return K.review_growth(yearly, target)


def nps_from_stars(spark: SparkSession, folder: str) -> DataFrame:
    r = R.tag_state(_reviews(spark, folder)).where(F.col("state").isNotNull())
    return K.nps(r, ["state"]).select("state", "answers", "promoters", "detractors", "nps")


def success_label(spark: SparkSession, folder: str) -> DataFrame:
    return K.success_label(_current(spark, folder))


def success_label_top_quartile(spark: SparkSession, folder: str) -> DataFrame:
    return K.success_label_top_quartile(_current(spark, folder))


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_reviews(read_table(spark, folder, "place_reviews", spread=True), read_table(spark, folder, "lexicon"))


def label_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and labelled reviews, written to the shared output folder and read back."""
    dst = job_path(spark, folder, "tables", "label_sentiment")
    _labelled(spark, folder).select("user_id", "gmap_id", "time", "rating", "score", "label").write.mode(
        "overwrite"
    ).parquet(dst)
    return spark.read.parquet(dst)


def sentiment_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return S.sentiment_per_month(R.with_review_time(_labelled(spark, folder)))


def positive_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return S.positive_share_by_category(_labelled(spark, folder), _current(spark, folder))


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_trends(_current(spark, folder), R.with_review_time(_reviews(spark, folder).select("gmap_id", "time")))


def owner_response_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Owner reply rate and median reply delay per US state and year of the review."""
    r = R.with_review_time(R.tag_state(_reviews(spark, folder).select("time", "resp", "source_file")))
    return A.owner_response_rate(r)


def reviewer_concentration(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most active reviewers and the cumulative share of all map reviews they wrote."""
    return A.reviewer_concentration(_reviews(spark, folder).select("user_id"), k)


def late_landed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per state folder, how many map reviews landed after later-dated reviews in earlier files."""
    return R.late_landed(_reviews(spark, folder).select("time", "source_file"))


def translated_review_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per state folder, the share of map reviews whose text holds a translated/original pair."""
    return R.translated_share(_reviews(spark, folder).select("text", "source_file"))


def unfavourable_categories_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Categories with the most reviews whose text reads as negative or neutral."""
    return A.unfavourable_categories(_current(spark, folder), _labelled(spark, folder), label_col="label")


def train_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of map reviews by a model learnt from the stars of business reviews. The model and the scored
    reviews are saved."""
    model = train_favourable(read_table(spark, folder, "business_reviews", spread=True), job_path(spark, folder, "models", "sentiment"))
    reviews = read_table(spark, folder, "place_reviews", spread=True)
    dst = job_path(spark, folder, "tables", "learnt_sentiment")
    favourable(reviews, model, ["user_id", "gmap_id", "time", "rating"]).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def forecast_category_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Map reviews expected in each place category over the coming year."""
    return category_demand(_reviews(spark, folder), _current(spark, folder))


def publish_review_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all reviews and the dimension of what they are about, both from one run; returns the reviews.

    Readers open both through ``Release``, so they never see keys of different runs.
    """
    reviews = R.union_sources(_reviews(spark, folder), read_table(spark, folder, "business_reviews"))
    release = Release(spark, job_path(spark, folder, "releases", "review_star"))
    run = release.begin()
    dimension = run.write("dim_business", business_dimension(reviews, _current(spark, folder), read_table(spark, folder, "businesses")))
    run.write("fact_reviews", review_facts(reviews, dimension))
    run.finish()
    return release.read("fact_reviews")


def recommend_opening(spark: SparkSession, folder: str) -> DataFrame:
    """Where to open a restaurant, and of what kind: states by density, restaurant categories by positive reviews."""
    density = state_density(read_table(spark, folder, "census_payloads"), read_table(spark, folder, "land_areas"))
    labelled = R.tag_state(_labelled(spark, folder))
    return opening_ranks(labelled, _current(spark, folder), density.select(F.col("name").alias("state"), "density"))
