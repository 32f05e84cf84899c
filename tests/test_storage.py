"""Writers: CSV round trip, bounded files, compaction, merge by key, halves."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from placelens.operators.reviews import split_halves
from placelens.plans.storage import export_places_csv
from placelens.session import list_data_files
from placelens.sources import sinks

DATA = os.environ["TEST_DATA_DIR"]


def test_csv_round_trip_keeps_nested_and_padding(spark, tmp_path):
    places = spark.read.parquet(os.path.join(DATA, "odd", "places.parquet"))
    flat = sinks.nested_to_json(places, {"category_json": "category", "hours_json": "hours", "misc_json": "MISC"}).select(
        "gmap_id", "name", "address", "avg_rating", "num_of_reviews", "category_json", "hours_json", "misc_json"
    )
    dst = str(tmp_path / "csv")
    sinks.export_csv(flat, dst)
    assert len(list_data_files(spark, dst, ".csv")) == 1
    back = sinks.read_csv(spark, dst, "gmap_id string, name string, address string, avg_rating double, num_of_reviews bigint, category_json string, hours_json string, misc_json string")
    cols = flat.columns

    def key(r):
        return repr(tuple(r[c] for c in cols))

    assert sorted(map(key, back.collect())) == sorted(map(key, flat.collect()))
    names = places.schema["MISC"].dataType.names
    for r in sinks.nested_to_json(places, {"misc_json": "MISC", "hours_json": "hours"}).collect():
        if r.MISC is None:
            assert r.misc_json is None
        else:
            misc = json.loads(r.misc_json)
            assert list(misc) == names and misc == r.MISC.asDict()
        assert (json.loads(r.hours_json) if r.hours_json else None) == r.hours


def test_chunked_and_compacted(spark, tmp_path):
    reviews = spark.read.parquet(os.path.join(DATA, "sf0.01", "business_reviews.parquet"))
    dst = str(tmp_path / "chunks")
    sinks.write_chunked(reviews, dst, rows_per_file=500)
    files = list_data_files(spark, dst, ".parquet")
    assert all(spark.read.parquet(f).count() <= 500 for f in files) and len(files) >= reviews.count() // 500
    assert spark.read.parquet(dst).exceptAll(reviews).count() == 0 and reviews.exceptAll(spark.read.parquet(dst)).count() == 0
    places = spark.read.parquet(os.path.join(DATA, "sf0.01", "places.parquet")).repartition(5)
    out = str(tmp_path / "compact")
    sinks.compact(places, out, files=2)
    assert len(list_data_files(spark, out, ".parquet")) <= 2
    assert spark.read.parquet(out).exceptAll(places).count() == 0 and places.exceptAll(spark.read.parquet(out)).count() == 0


def test_merge_by_key_is_idempotent(spark, tmp_path):
    base = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    target = str(tmp_path / "t")
    sinks.merge_by_key(base, target, "k")
    upd = spark.createDataFrame([("b", 20), ("c", 3)], "k string, v int")
    sinks.merge_by_key(upd, target, "k")
    got = sinks.merge_by_key(upd, target, "k")
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("b", 20), ("c", 3)]


def test_failed_merge_leaves_the_table(spark, tmp_path):
    target = str(tmp_path / "t")
    sinks.merge_by_key(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), target, "k")
    broken = spark.range(2).select(F.col("id").cast("string").alias("k"), F.raise_error(F.lit("stop")).cast("int").alias("v"))
    with pytest.raises(Exception, match="stop"):
        sinks.merge_by_key(broken, target, "k")
    assert sorted(tuple(r) for r in sinks.read_merged(spark, target).collect()) == [("a", 1), ("b", 2)]
    got = sinks.merge_by_key(spark.createDataFrame([("b", 3)], "k string, v int"), target, "k")
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("b", 3)]


def test_partitioned_table_is_replaced_in_full(spark, tmp_path):
    out = str(tmp_path / "by_state")
    rows = spark.createDataFrame([("NJ", 1), ("PA", 2)], "state string, v int")
    sinks.write_partitioned(rows, out)
    sinks.write_partitioned(rows.where("state = 'NJ'"), out)
    assert [tuple(r) for r in spark.read.parquet(out).select("state", "v").collect()] == [("NJ", 1)]


def test_halves(spark):
    ids = spark.range(0, 11).select(F.format_string("r%02d", "id").alias("review_id"), F.col("id").alias("stars"))
    rows = split_halves(ids, "review_id").collect()
    got = {r.review_id: r.half for r in rows}
    assert all(r.review_id == f"r{r.stars:02d}" for r in rows)
    assert [got[f"r{i:02d}"] for i in range(11)] == ["head"] * 5 + ["tail"] * 6


def test_append_twice_doubles(spark, tmp_path):
    rows = spark.createDataFrame([("r1", 1.0), ("r2", 2.0)], "review_id string, stars double")
    loc = str(tmp_path / "appended")
    sinks.publish_append(rows, "appended_reviews_check", loc)
    table = sinks.publish_append(rows, "appended_reviews_check", loc)
    assert sorted(r.review_id for r in table.collect()) == ["r1", "r1", "r2", "r2"]


@pytest.mark.parametrize("name", ["Bar", "Bar\nGrill"])
def test_exported_places_are_read_by_many_tasks_unless_records_span_lines(spark, tmp_path, name):
    # Made-up places, one of them perhaps with a line break in its name.
    places = spark.read.parquet(os.path.join(DATA, "sf0.01", "places.parquet"))
    places = places.unionByName(places.limit(1).withColumn("name", F.lit(name)))
    places.write.parquet(str(tmp_path / "places.parquet"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = export_places_csv(spark, str(tmp_path))
        assert (back.rdd.getNumPartitions() > 1) == ("\n" not in name)
        assert sorted(r.name or "" for r in back.collect()) == sorted(r.name or "" for r in places.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
