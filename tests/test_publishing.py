"""The review star and what is published together, profiles of fields found in the data, and opening ranks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelens.operators.openings import opening_ranks
from placelens.operators.profiling import describe_fields
from placelens.plans.reviews import publish_review_star
from placelens.session import job_path
from placelens.sources.releases import Release

DATA = os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_star_keeps_every_review_and_its_target(spark, size):
    folder = os.path.join(DATA, size)
    facts = publish_review_star(spark, folder)
    dimension = Release(spark, job_path(spark, folder, "releases", "review_star")).read("dim_business")
    rows = dimension.orderBy("business_key").collect()
    assert [row.business_key for row in rows] == list(range(1, len(rows) + 1))
    assert [(row.source, row.target_id) for row in rows] == sorted({(row.source, row.target_id) for row in rows})
    places, businesses = (spark.read.parquet(f"{folder}/{name}_reviews.parquet") for name in ("place", "business"))
    counted = {(row.source, row.target_id): row.n for row in facts.groupBy("business_key").agg(F.count("*").alias("n")).join(dimension, "business_key").collect()}
    want = {("map", row.gmap_id): row["count"] for row in places.groupBy("gmap_id").count().collect()}
    want |= {("business", row.business_id): row["count"] for row in businesses.groupBy("business_id").count().collect()}
    assert counted == want


def test_a_failed_release_leaves_the_last_one(spark, tmp_path):
    release = Release(spark, str(tmp_path / "release"))
    assert release.current() == 0
    for k in range(3):
        run = release.begin()
        run.write("a", spark.range(k, k + 1))
        run.write("b", spark.range(k, k + 1))
        run.finish()
        release.begin().write("a", spark.range(100))  # and then it fails
        assert release.current() == k + 1
        assert [release.read(name).first()[0] for name in ("a", "b")] == [k, k]


def test_fields_are_described_without_being_listed(spark):
    draw = np.random.default_rng(2)
    numbers = {("f", "size"): [*draw.normal(size=50), 99.0], ("g", "size"): [4.0], ("g", "new"): [1.0, 1.0, 5.0]}
    rows = [(*key, float(x)) for key, found in numbers.items() for x in found] + [("f", "mixed", 1.0), ("f", "mixed", None)]
    values = spark.createDataFrame(rows, "folder string, field string, value double")
    sizes = spark.createDataFrame([("f", 60), ("g", 4)], "folder string, rows long")
    found = {(row.folder, row.field): row for row in describe_fields(values, sizes, "folder").collect()}
    assert set(found) == set(numbers)
    for key, x in numbers.items():
        row, (q1, median, q3) = found[key], np.quantile(x, [0.25, 0.5, 0.75])
        outliers = sum(v < q1 - 1.5 * (q3 - q1) or v > q3 + 1.5 * (q3 - q1) for v in x)
        assert np.allclose([row["count"], row["mean"], row["min"], row.q1, row.median, row.q3, row["max"]], [len(x), np.mean(x), min(x), q1, median, q3, max(x)])
        assert (row.std is None) if len(x) < 2 else abs(row.std - np.std(x, ddof=1)) < 1e-9
        assert row.outliers == outliers and abs(row.outlier_pct - 100 * outliers / row.rows) < 1e-9


def test_openings_rank_states_and_their_restaurants(spark):
    # Made-up places and labels.
    current = spark.createDataFrame([("p", ["Thai Restaurant", "Bar"]), ("q", ["restaurant"]), ("r", None)], "gmap_id string, categories array<string>")
    rows = [("p", "Ohio", "positive"), ("p", "Ohio", "negative"), ("q", "Ohio", "positive"), ("q", "Utah", "neutral"), ("q", None, "positive"),
            ("p", "Guam", "positive"), ("r", "Ohio", "positive"), ("p", "Utah", None)]
    labelled = spark.createDataFrame(rows, "gmap_id string, state string, label string")
    density = spark.createDataFrame([("Ohio", 5.0), ("Utah", 7.0), ("Utah", None)], "state string, density double")
    found = sorted(map(tuple, opening_ranks(labelled, current, density).collect()), key=lambda row: (row[0], row[3]))
    assert found == [
        (1, "Utah", 7.0, 1, "restaurant", 1, 0, 0.0),
        (2, "Ohio", 5.0, 1, "restaurant", 1, 1, 1.0),
        (2, "Ohio", 5.0, 2, "Thai Restaurant", 2, 1, 0.5),
        (3, "Guam", None, 1, "Thai Restaurant", 1, 1, 1.0),
    ]
