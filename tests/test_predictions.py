"""Learnt sentiment and expected demand: what they promise on data that they have not seen."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from placelens.operators.forecast import YEAR_MS, category_demand
from placelens.operators.model import evaluate_classifier
from placelens.operators.places import current_places, place_categories
from placelens.operators.text_model import favourable, train_favourable

DATA = os.environ["TEST_DATA_DIR"]


def _table(spark, size, name):
    return spark.read.parquet(os.path.join(DATA, size, f"{name}.parquet"))


def test_sentiment_learnt_from_businesses_holds_for_places(spark, tmp_path):
    model = train_favourable(_table(spark, "sf0.01", "business_reviews"), str(tmp_path / "model"))
    reviews = _table(spark, "sf0.01", "place_reviews")
    scored = favourable(reviews, model, ["rating", "text"]).persist()
    assert scored.count() == reviews.where("text is not null").count()
    assert scored.groupBy("text").agg(F.count_distinct("probability").alias("n")).where("n > 1").isEmpty()
    known = scored.where("rating is not null").select((F.col("rating") >= 4).cast("int").alias("label"), "probability", "prediction")
    quality = evaluate_classifier(known).first()
    larger = known.agg(F.greatest(F.avg("label"), 1 - F.avg("label"))).first()[0]
    assert quality.rows >= 1000 and quality.roc_auc >= 0.85 and quality.accuracy > larger
    odd = spark.createDataFrame([("", 1), (None, 2), ("?!", 3)], "text string, k int")
    assert sorted(row.k for row in favourable(odd, model, ["k"]).where("probability between 0 and 1").collect()) == [1, 3]


def test_expected_demand_is_close_to_the_year_held_back(spark):
    reviews, places = _table(spark, "sf0.1", "place_reviews"), current_places(_table(spark, "sf0.1", "places"))
    latest = reviews.agg(F.max("time")).first()[0]
    for years in (1, 2):
        end = latest - (years - 1) * YEAR_MS
        known = reviews.where(F.col("time") <= end - YEAR_MS)
        came = reviews.where((F.col("time") > end - YEAR_MS) & (F.col("time") <= end)).join(place_categories(places), "gmap_id")
        actual = {row.category_name: row["count"] for row in came.groupBy("category_name").count().collect()}
        expected = {row.category_name: row for row in category_demand(known, places).collect()}
        total = sum(actual.values())
        error = sum(abs(actual.get(name, 0) - (expected[name].next_year if name in expected else 0)) for name in {*actual, *expected})
        assert total >= 10_000 and error <= 0.3 * total
        assert any(row.next_year != row.last_year for row in expected.values())


def test_demand_of_old_and_empty_categories(spark):
    # Made-up places: one with new reviews, one with a single old one, one without any.
    places = spark.createDataFrame([("a", ["Bar"]), ("b", ["Mill"]), ("c", ["Inn"])], "gmap_id string, categories array<string>")
    rows = [("a", 3 * YEAR_MS), ("a", 3 * YEAR_MS - 1), ("a", 2 * YEAR_MS), ("b", 5), ("b", None)]
    reviews = spark.createDataFrame(rows, "gmap_id string, time long")
    found = {row.category_name: row for row in category_demand(reviews, places).collect()}
    assert set(found) == {"Bar", "Mill"}
    assert found["Bar"].last_year == 2 and found["Bar"].trend == "growing" and found["Bar"].growth_pct > 0
    assert (found["Mill"].last_year, found["Mill"].next_year, found["Mill"].growth_pct, found["Mill"].trend) == (0, 0, None, "flat")
    assert category_demand(reviews.limit(0), places).count() == 0
