"""Raw landed files, file inventories and small relational helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from placelens.functions.categories import filter_categories
from placelens.operators.relational import attach_categories, lookup_column, project


def test_relational_helpers(spark):
    df = spark.createDataFrame([("p1", "x"), ("p2", "y")], "gmap_id string, other string")
    assert project(df, drop=["other"], rename={"gmap_id": "id"}).columns == ["id"]
    lookup = spark.createDataFrame([("p1", "A"), ("p1", "A"), ("p3", "C")], "gmap_id string, city string")
    assert sorted((r.gmap_id, r.city) for r in lookup_column(df, lookup, "gmap_id", ["city"]).collect()) == [("p1", "A"), ("p2", None)]
    bridge = spark.createDataFrame([("p1", 1), ("p1", 2)], "gmap_id string, category_id int")
    dim = spark.createDataFrame([(1, "Barber shop"), (2, "Cafe")], "category_id int, category_name string")
    rows = attach_categories(df, bridge, dim, "gmap_id")
    assert rows.count() == 3
    assert filter_categories(rows, keywords=["bar"]).count() == 1
    assert filter_categories(rows, keywords=["bar"], whole_word=True).count() == 0
    assert filter_categories(rows, ids=[2]).select(F.col("category_name")).first()[0] == "Cafe"
