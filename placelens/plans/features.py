"""Feature, screening and model jobs for the place-success question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelens.operators import features as X
from placelens.operators import kpi as K
from placelens.operators import model as M
from placelens.operators import places as P
from placelens.operators.census import enrich_with_census
from placelens.operators.relational import ranked
from placelens.session import job_path
from placelens.sources.tables import read_table


def _places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def category_relative_features(spark: SparkSession, folder: str) -> DataFrame:
    return X.category_relative_features(P.place_category_star(_places(spark, folder)))


def review_history_features(spark: SparkSession, folder: str, as_of: str = X.AS_OF) -> DataFrame:
    return X.review_history_features(read_table(spark, folder, "place_reviews"), as_of)


def vote_features(spark: SparkSession, folder: str) -> DataFrame:
    return X.vote_features(read_table(spark, folder, "business_reviews"))


def attribute_features(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    p = _places(spark, folder)
    return X.attribute_features(p, P.attribute_items(p), top_n)


def attribute_ratings(spark: SparkSession, folder: str) -> DataFrame:
    p = _places(spark, folder)
    return X.attribute_ratings(P.attribute_items(p), P.current_places(p))


def _feature_table(spark: SparkSession, folder: str) -> DataFrame:
    p = _places(spark, folder)
    current = P.current_places(p)
    census = enrich_with_census(current, read_table(spark, folder, "city_counties"), read_table(spark, folder, "county_census"))
    return X.place_feature_table(current, P.attribute_items(p), P.opening_intervals(p), census, K.success_label(current))


def screen_features(spark: SparkSession, folder: str) -> DataFrame:
    return X.screen_features(_feature_table(spark, folder), X.MODEL_FEATURES)


def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    table = _feature_table(spark, folder)
    split = M.stratified_split(table)
    return M.class_weights(M.impute_and_scale(split, X.MODEL_FEATURES))


def prepare_training_set(spark: SparkSession, folder: str) -> DataFrame:
    return _prepared(spark, folder).select("gmap_id", "split", "label", "features", "weight")


def _scored_classifier(spark: SparkSession, folder: str) -> DataFrame:
    prepared = _prepared(spark, folder).select("gmap_id", "split", "label", "features", "weight").checkpoint(eager=True)
    scored = M.train_classifier(prepared, job_path(spark, folder, "models", "success_classifier"))
    return scored.checkpoint(eager=True)


def train_success_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _scored_classifier(spark, folder)


def evaluate_success_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return M.evaluate_classifier(_scored_classifier(spark, folder))


def train_rating_regressor(spark: SparkSession, folder: str, top_categories: int = 20) -> DataFrame:
    """Boosted-tree regressor of the published rating; features plus flags of the most common categories."""
    table = _feature_table(spark, folder)
    counts = table.select("gmap_id", F.explode("categories").alias("c")).groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    top = ranked(counts, [F.col("n").desc(), F.col("c").asc()], top_categories).agg(
        F.array_sort(F.collect_list(F.struct("rank", "c"))).alias("t")
    ).select("t.c").scalar()
    prepared = M.impute_and_scale(M.stratified_split(table), X.MODEL_FEATURES)
    flagged = prepared.withColumn("_top", top).withColumn(
        "features",
        F.concat(
            F.col("features"),
            F.transform("_top", lambda c: F.when(F.array_contains(F.col("categories"), c), 1.0).otherwise(0.0)),
        ),
    )
    rated = flagged.where(F.col("avg_rating").isNotNull()).select("gmap_id", "split", "avg_rating", "features").checkpoint(eager=True)
    return M.train_regressor(rated, job_path(spark, folder, "models", "rating_regressor"))
