"""Incremental loads: results equal the batch jobs, and reruns add nothing."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from placelens.plans import streams
from placelens.streaming import ingest as S
from placelens.streaming.scores import PlaceScores

DATA = os.environ["TEST_DATA_DIR"]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _names(schema):
    return [column.split(" ")[0] for column in schema.split(", ")]


def test_review_stats_stream_equals_batch(spark, tmp_path):
    folder = os.path.join(DATA, "sf0.01")
    root = str(tmp_path / "stats")
    for _ in range(2):
        S.review_stats_stream(spark, f"{folder}/place_reviews.parquet*", f"{root}/t", f"{root}/c")
    got = S.read_review_stats(spark, f"{root}/t")
    r = spark.read.parquet(os.path.join(folder, "place_reviews.parquet"))
    want = r.groupBy("gmap_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.avg("rating").alias("mean_rating"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    )
    cols = ["gmap_id", "reviews", "rated", "mean_rating", "first_time", "last_time"]
    assert _rows(got, cols) == _rows(want, cols)


def test_census_latest_payload_wins(spark, tmp_path):
    src = tmp_path / "census"
    old = '[["NAME","P1_001N","state","county"],["A County, X","10","01","001"],["B County, X","N/A","01","003"]]'
    new = '[["NAME","P1_001N","state","county"],["A County, X","12","01","001"]]'
    df = spark.createDataFrame(
        [("2023-01-01 00:00:00", "county", "01", old), ("2023-02-01 00:00:00", "county", "01", new)],
        "fetched_at string, geography string, state_fips string, payload string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    df.coalesce(1).write.parquet(str(src))
    root = str(tmp_path / "pop")
    S.census_stream(spark, str(src), f"{root}/t", f"{root}/c")
    got = {r.county_fips: (r.name, r.population) for r in S.read_population(spark, f"{root}/t").collect()}
    assert got == {"001": ("A County, X", 12), "003": ("B County, X", None)}


def test_review_stats_take_part_files_with_old_dates(spark, tmp_path):
    reviews = spark.read.parquet(os.path.join(DATA, "sf0.001", "place_reviews.parquet"))
    source = tmp_path / "raw"
    table = source / "place_reviews.parquet"
    early = F.pmod(F.xxhash64("gmap_id", "user_id"), F.lit(2)) == 0
    reviews.where(early).write.parquet(str(table))
    streams.place_review_stats_stream(spark, str(source))
    before = set(table.glob("*.parquet"))
    reviews.where(~early).write.mode("append").parquet(str(table))
    for path in set(table.glob("*.parquet")) - before:
        os.utime(path, (1_000_000_000, 1_000_000_000))
    got = {r.gmap_id: r.reviews for r in streams.place_review_stats_stream(spark, str(source)).collect()}
    assert got == {r.gmap_id: r["count"] for r in reviews.groupBy("gmap_id").count().collect()}


def test_nothing_landed_gives_no_rows(spark, tmp_path):
    lines = spark.createDataFrame([], S.LANDING_LINE_SCHEMA)
    lines.write.parquet(str(tmp_path / "landing_lines.parquet"))
    for _ in range(2):
        assert streams.ingest_landing_reviews(spark, str(tmp_path)).count() == 0
        assert streams.ingest_landing_places(spark, str(tmp_path)).count() == 0


def test_files_are_staged_in_the_order_in_which_they_landed(spark, tmp_path):
    rows = [(f"landing/review-X/{k}.json", 1, "{}", f"2024-01-{31 - k:02d} 00:00:00") for k in range(12)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string, landed_at string")
    S.stage_lines(lines.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")), str(tmp_path / "staged"))
    files = sorted((tmp_path / "staged").glob("*.parquet"), key=lambda path: path.stat().st_mtime_ns)
    first = [min(row.landed_at for row in spark.read.parquet(str(path)).collect()) for path in files if spark.read.parquet(str(path)).count()]
    assert first == sorted(first) and len(first) > 1


def test_place_scores_equal_one_batch_over_everything(spark, tmp_path):
    # Made-up reviews: repeats in the stored table, in one file, and between files and the table.
    def review(user, place, rating, text, time=5):
        return {"user_id": user, "gmap_id": place, "time": time, "rating": rating, "text": text}

    stored = [review("a", "p", 5, "good"), review("a", "p", 5, "good"), review("b", "p", None, None), review("c", "q", 1, "bad", None)]
    files = [
        [review("a", "p", 5, "good"), review("d", "p", 2, "good bad bad"), review("d", "p", 2, "good bad bad")],
        [review("e", "new", 3, "one", 9), review("f", None, 3, "good"), None],
        [review("b", "p", None, None), review("b", "p", None, ""), review("e", "new", 3, "one", 9)],
    ]
    schema = "user_id string, gmap_id string, time long, rating long, text string"
    lexicon = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "word string, score double")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "scores")
    found = []
    for k, records in enumerate(files):
        rows = [(f"review-X/{k}.json", n, json.dumps(record) if record else "cut {") for n, record in enumerate(records, 1)]
        lines = spark.createDataFrame(rows, "file_path string, line_no long, line string").withColumn("landed_at", F.lit("2024-01-01").cast("timestamp_ntz"))
        S.stage_lines(lines, landing)
        scores = PlaceScores(spark, root, lexicon)
        scores.start(spark.createDataFrame(stored, schema))
        scores.take_in(landing)
        found.append(_rows(scores.read(), scores.read().columns))
    assert found[-1] == [("new", 1, 3.0, 0, 1, 0, 9), ("p", 4, 3.5, 1, 1, 1, 5), ("q", 1, 1.0, 0, 0, 1, None)]
    scores.take_in(landing)
    assert _rows(scores.read(), scores.read().columns) == found[-1]
    # A batch that is run again, as after a failure, changes nothing.
    again = spark.createDataFrame([record for record in files[2]], schema)
    scores.add(again, 2)
    assert _rows(scores.read(), scores.read().columns) == found[-1]
    assert scores.reviews().count() == 6
    assert [row.line_no for row in spark.read.parquet(f"{root}/rejects").collect()] == [3]
