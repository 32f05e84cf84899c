"""Profiling statistics, indicators and rankings on small built inputs, checked against NumPy."""

from __future__ import annotations

import math
import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelens.operators import analytics as A
from placelens.operators import kpi as K
from placelens.operators import profiling as Q
from placelens.operators.census import state_density
from placelens.operators.model import evaluate_classifier
from placelens.operators.reviews import with_review_time

DATA = os.environ["TEST_DATA_DIR"]


def test_iqr_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = Q.iqr_outliers(df, ["x"]).first()
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence, r.outliers, r.rows) == (1.75, 4.75, -2.75, 9.25, 1, 5)
    assert r.outlier_pct == 20.0


def test_describe_matches_numpy(spark):
    vals = [1.0, 2.0, 3.0, 10.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = Q.describe_numeric(df, ["x"]).first()
    arr = np.array([1.0, 2.0, 3.0, 10.0])
    assert r["count"] == 4
    assert r.p25 == 1.75 and r.p50 == 2.5 and r.p75 == 4.75
    assert math.isclose(r.std, arr.std(ddof=1))


def test_histogram_golden_and_numpy(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    assert [r["count"] for r in Q.histogram(df, "v", 2).orderBy("bin").collect()] == [1, 2]
    path = os.path.join(DATA, "sf0.01", "places.parquet")
    ratings = [r.avg_rating for r in spark.read.parquet(path).where("avg_rating is not null").collect()]
    counts, _ = np.histogram(ratings, bins=8)
    got = [r["count"] for r in Q.histogram(spark.read.parquet(path), "avg_rating", 8).orderBy("bin").collect()]
    assert got == list(counts)


def test_constant_histogram_single_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = Q.histogram(df, "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0, 0]


def test_density_matches_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 4.0, 4.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = Q.density_curve(df, "v", 50).orderBy("point").collect()
    x = np.linspace(min(vals), max(vals), 50)
    a = np.array(vals)
    h = a.std(ddof=1) * len(a) ** (-0.2)
    want = np.exp(-((x[:, None] - a[None, :]) ** 2) / (2 * h * h)).sum(1) / (len(a) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r.x for r in got], x) and np.allclose([r.density for r in got], want)


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=50)
    b = a * 0.5 + rng.normal(size=50)
    rows = [(float(x), float(y), 1.0) for x, y in zip(a, b)] + [(None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.corr for r in Q.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(m[("a", "b")], np.corrcoef(a, b)[0, 1], rel_tol=1e-9)
    assert m[("a", "b")] == m[("b", "a")] and m[("a", "a")] == pytest.approx(1.0)
    assert m[("c", "c")] is None and m[("a", "c")] is None


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "v double")
    r = Q.box_stats(df, {"v": F.col("v")}).first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.beyond) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_fixed_edges(spark):
    df = spark.createDataFrame([(0,), (1,), (49,), (50,), (7000,)], "length int")
    got = [(r.lower, r.upper, r["count"]) for r in Q.fixed_edge_histogram(df, "length", [0, 1, 50, 5000]).orderBy("lower").collect()]
    assert got == [(0, 1, 1), (1, 50, 2), (50, 5000, 1), (5000, None, 1)]


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "gmap_id string, time bigint, rating bigint, label string")


def ms(d: date) -> int:
    return int((np.datetime64(d) - np.datetime64("1970-01-01")).astype("timedelta64[ms]").astype(int))


def test_months_with_gaps_and_sentiment(spark):
    from placelens.operators.sentiment import sentiment_per_month

    r = with_review_time(_reviews(spark, [("p", ms(date(2020, 1, 5)), 5, "positive"), ("p", ms(date(2020, 3, 9)), 1, "negative"), ("p", None, 3, "neutral")]))
    got = [(x.month_end, x.reviews) for x in A.reviews_per_month(r).orderBy("month_end").collect()]
    assert got == [(date(2020, 1, 31), 1), (date(2020, 2, 29), 0), (date(2020, 3, 31), 1)]
    s = [tuple(x) for x in sentiment_per_month(r).orderBy("month_end").collect()]
    assert s == [(date(2020, 1, 31), 1, 0, 0), (date(2020, 3, 31), 0, 0, 1)]


def test_review_density_example(spark):
    # Made-up places and addresses for the test.
    cur = spark.createDataFrame(
        [
            ("a", "A, 1 St, X, NJ 07102, United States", ["Restaurant"]),
            ("b", "B, 2 St, X, NJ 07102, United States", ["Pizza restaurant"]),
            ("c", "C, 3 St, Y, NJ 07102, United States", ["restaurant"]),
            ("d", "D, 4 St, X, NY 07102, United States", ["Restaurant"]),
        ],
        "gmap_id string, address string, categories array<string>",
    )
    reviews = spark.createDataFrame([("a",), ("a",), ("a",), ("d",)], "gmap_id string")
    got = [(r.city, r.restaurants, r.reviews, r.density) for r in A.review_density_by_city(cur, reviews).collect()]
    assert got == [("X", 2, 3, 1.5)]


def test_kpi_examples(spark):
    rows = [(5,)] * 60 + [(4,)] * 30 + [(2,)] * 60
    c = K.csat(spark.createDataFrame(rows, "rating bigint").withColumn("g", F.lit(1)), ["g"]).first()
    assert (c.rated, c.positive, c.csat) == (150, 90, 60.0)
    yearly = spark.createDataFrame([(2020, 50000), (2021, 56000), (2023, 10)], "year int, reviews bigint")
    g = {r.year: (r.growth_pct, r.target_met) for r in K.review_growth(yearly).collect()}
    assert g[2021] == (12.0, True) and g[2020] == (None, None) and g[2023] == (None, None)
    answers = [(5,)] * 120 + [(4,)] * 40 + [(1,)] * 40
    n = K.nps(spark.createDataFrame(answers, "rating bigint").withColumn("g", F.lit(1)), ["g"]).first()
    assert (n.answers, n.promoters, n.detractors, n.nps) == (200, 120, 40, 40.0)
    cur = spark.createDataFrame([("a", 4.0, 50), ("b", 3.9, 500), ("c", 5.0, 49), ("d", None, 90)], "gmap_id string, avg_rating double, num_of_reviews bigint")
    assert {r.gmap_id: r.success for r in K.success_label(cur).collect()} == {"a": True, "b": False, "c": False, "d": False}


def test_state_density_example(spark):
    payload = '[["NAME","P1_001N","state"],["A","1000","01"],["B","5","02"],["C",null,"03"]]'
    payloads = spark.createDataFrame([(payload, "state", None)], "payload string, geography string, state_fips string").withColumn(
        "fetched_at", F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    )
    areas = spark.createDataFrame([("A", 10), ("C", 3)], "name string, land_area bigint")
    got = {r.name: (r.population, r.land_area, r.density) for r in state_density(payloads, areas).collect()}
    assert got == {"A": (1000, 10, 100.0), "B": (5, None, None), "C": (None, 3, None)}


def test_auc_with_ties(spark):
    rows = [(1, 0.9, 1), (1, 0.5, 1), (0, 0.5, 1), (0, 0.1, 0), (1, 0.1, 0), (0, 0.2, 0)]
    r = evaluate_classifier(spark.createDataFrame(rows, "label int, probability double, prediction int")).first()
    pos = [p for l, p, _ in rows if l == 1]
    neg = [p for l, p, _ in rows if l == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert r.roc_auc == pytest.approx(auc)
    assert (r.rows, r.precision, r.recall, r.accuracy) == (6, 2 / 3, 2 / 3, 4 / 6)


def test_exact_quantiles(spark):
    from placelens.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    rows = [("a", float(v)) for v in rng.normal(size=301)] + [("b", float(v)) for v in rng.integers(0, 4, 50)]
    rows += [("c", 7.0), (None, 1.0), (None, 2.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: r.q for r in exact_quantiles(df, ["g"], probs).collect()}
    for g in ("a", "b", "c", None):
        vals = [v for k, v in rows if k == g and v is not None]
        assert np.allclose(got[g], np.quantile(vals, probs)), g


def test_owner_response_and_reviewers(spark):
    import pandas as pd

    path = os.path.join(DATA, "sf0.01", "place_reviews.parquet")
    from placelens.plans.reviews import owner_response_rate, reviewer_concentration

    got = {(r.state, r.year): r for r in owner_response_rate(spark, os.path.join(DATA, "sf0.01")).collect()}
    pdf = spark.read.parquet(path).toPandas()
    pdf["state"] = pdf.source_file.str.extract(r"(?:^|/)review-([^/]+)/")[0].str.replace("_", " ")
    pdf = pdf[pdf.time.notna() & pdf.state.notna()]
    pdf["year"] = pd.to_datetime(pdf.time, unit="ms").dt.year
    for (state, year), g in pdf.groupby(["state", "year"]):
        replied = g.resp.map(lambda x: x is not None and x["text"] is not None)
        delays = [(x["time"] - t) / 3.6e6 for x, t, ok in zip(g.resp, g.time, replied) if ok and x["time"] >= t]
        row = got[(state, year)]
        assert (row.reviews, row.replied) == (len(g), int(replied.sum()))
        assert (row.median_reply_hours is None and not delays) or math.isclose(row.median_reply_hours, float(np.median(delays)))
    top = reviewer_concentration(spark, os.path.join(DATA, "sf0.01"), 5).orderBy("rank").collect()
    counts = spark.read.parquet(path).toPandas().groupby("user_id").size()
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(r.user_id, r.reviews) for r in top] == want
    assert math.isclose(top[-1].cumulative_share, sum(n for _, n in want) / counts.sum())


@pytest.mark.parametrize("others", [0, 3000])
def test_sentiment_with_small_and_large_lexicons(spark, others):
    from placelens.operators import sentiment as S

    # Made-up review texts for the test, with repeats, case, apostrophes and no text.
    texts = ["GREAT food, great staff", "awful... not great", "don't go", None, "GREAT food, great staff", "plain"]
    reviews = spark.createDataFrame([(f"u{i}", t) for i, t in enumerate(texts)], "user_id string, text string")
    lex = spark.createDataFrame([("great", 3.1), ("awful", -2.5), ("don't", -1.0)] + [(f"zz{k}", 9.0) for k in range(others)], "word string, score double")
    scored = {r.user_id: (r.score, r.label) for r in S.score_reviews(reviews, lex).collect()}
    assert scored["u0"] == (6.2, "positive") and scored["u3"] == (None, None) and scored["u5"] == (0.0, "neutral")
    assert scored["u1"] == (0.6, "positive") and scored["u2"] == (-1.0, "negative")


def test_iqr_all_null_column_keeps_its_row(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    got = {r.column_name: r for r in Q.iqr_outliers(df, ["a", "b"]).collect()}
    assert got["b"].q1 is None and got["b"].outliers == 0 and got["b"].rows == 2
    assert got["a"].q1 == 1.25
