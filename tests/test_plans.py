"""Physical plans of core jobs: no row-at-a-time Python, no Cartesian products, filters and column
pruning pushed into the Parquet scans."""

from __future__ import annotations

import os
import re

import pytest

from placelens.plans import  places, reviews

DATA = os.environ["TEST_DATA_DIR"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark):
    plan = _plan(reviews.unfavourable_categories(spark, os.path.join(DATA, "sf0.001")))
    review_scan = [line for line in plan.split("\n") if "place_reviews.parquet" in line][0]
    assert "LessThanOrEqual(rating,3)" in review_scan
    assert re.search(r"ReadSchema: struct<rating:bigint,gmap_id:string>", review_scan)
    plan = _plan(reviews.rating_distribution(spark, os.path.join(DATA, "sf0.001")))
    scan = [line for line in plan.split("\n") if "place_reviews.parquet" in line][0]
    assert "IsNotNull(rating)" in scan and "ReadSchema: struct<rating:bigint>" in scan


def test_reviews_are_reduced_per_place_before_category_joins(spark):
    plan = _plan(reviews.unfavourable_categories(spark, os.path.join(DATA, "sf0.001")))
    join_at = plan.index("Join")
    assert "HashAggregate(keys=[gmap_id" in plan[join_at:]
