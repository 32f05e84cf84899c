"""Relational helpers: unions, conformed unions, top-k, membership, missing values, scans."""

from __future__ import annotations

import os

from placelens.operators.relational import drop_missing, keep_members, ranked, top_k, union_by_name, union_conformed
from placelens.sources.tables import scan_ndjson, scan_parquet

DATA = os.environ["TEST_DATA_DIR"]


def test_unions(spark):
    a = spark.createDataFrame([("x", 1)], "k string, n bigint")
    b = spark.createDataFrame([(2.0, "y", "extra")], "n double, k string, z string")
    u = union_by_name([a, b.select("k", "z")])
    assert sorted((r.k, r.n, r.z) for r in u.collect()) == [("x", 1, None), ("y", None, "extra")]
    c = union_conformed([a, b], [("k", "string"), ("n", "bigint"), ("z", "string")])
    assert sorted((r.k, r.n, r.z) for r in c.collect()) == [("x", 1, None), ("y", 2, "extra")]


def test_top_k_and_slices(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1), ("e", None)], "k string, m bigint")
    assert [(r.rank, r.k) for r in top_k(df, "m", 3, "k").collect()] == [(1, "b"), (2, "c"), (3, "a")]
    assert [r.k for r in top_k(df, "m", 2, "k", ascending=True).collect()] == ["d", "a"]
    from pyspark.sql import functions as F

    sliced = ranked(df, [F.col("m").desc_nulls_last(), F.col("k")], k=2, offset=1).collect()
    assert [(r.rank, r.k) for r in sliced] == [(2, "c"), (3, "a")]


def test_membership_and_missing(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None)], "k string, v bigint")
    ids = spark.createDataFrame([("a",), ("a",)], "k string")
    assert keep_members(df, ids, "k").count() == 2
    assert drop_missing(df, ["v"]).count() == 2


def test_scans(spark, tmp_path):
    root = tmp_path / "nd"
    (root / "sub").mkdir(parents=True)
    # Made-up JSON-lines files with different extension cases in nested folders.
    (root / "a.json").write_text('{"x": 1}\n{"x": 2}\n')
    (root / "sub" / "b.JSON").write_text('{"x": 3}\n')
    (root / "sub" / "c.txt").write_text('{"x": 4}\n')
    assert sorted(r.x for r in scan_ndjson(spark, str(root), "x long").collect()) == [1, 2, 3]
    p = scan_parquet(spark, os.path.join(DATA, "sf0.001"), glob="places.parquet")
    assert p.count() == spark.read.parquet(os.path.join(DATA, "sf0.001", "places.parquet")).count()
