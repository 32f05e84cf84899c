"""Jobs without reference SQL, checked against plain Python / pandas versions on real tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from placelens.plans import business, features, places, profiling

DATA = os.environ["TEST_DATA_DIR"]
FOLDERS = ["sf0.01", "odd"]


def _places(folder):
    return pd.read_parquet(os.path.join(DATA, folder, "places.parquet"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_attribute_tables(spark, folder):
    p = _places(folder)
    items = []
    for gid, misc in zip(p.gmap_id, p.MISC):
        if misc is None:
            continue
        for t, vals in misc.items():
            if vals is not None and len(vals) > 0:
                items.extend((gid, t, v) for v in vals)
    path = os.path.join(DATA, folder)
    assert _rows(places.place_attribute_items(spark, path)) == Counter(items)
    types = {t: i + 1 for i, t in enumerate(sorted({t for _, t, _ in items}))}
    vals = sorted({v for _, _, v in items}, key=lambda v: (v is not None, v or ""))
    values = {v: i + 1 for i, v in enumerate(vals)}
    assert dict((r.attribute_type, r.attribute_type_id) for r in places.attribute_type_dim(spark, path).collect()) == types
    assert dict((r.attribute_value, r.attribute_value_id) for r in places.attribute_value_dim(spark, path).collect()) == values
    bridge = Counter((g, types[t], values[v]) for g, t, v in items if v is not None)
    assert _rows(places.place_attribute_bridge(spark, path)) == bridge


STRIP = re.compile(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$")
RANGE = re.compile(r"^(\d{1,2})(?::(\d{2}))?\s*(am|pm)[-–](\d{1,2})(?::(\d{2}))?\s*(am|pm)")


def _clock(h, m, half):
    return f"{int(h) % 12 + (12 if half == 'pm' else 0):02d}:{m or '00'}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_opening_intervals_and_rejects(spark, folder):
    p = _places(folder)
    ivs, rejects = [], []
    for gid, hours in zip(p.gmap_id, p.hours):
        if hours is None:
            continue
        for e in hours:
            e = list(e) if e is not None else []
            text = e[1] if len(e) > 1 else None
            t = STRIP.sub("", text).lower() if text is not None else None
            got = None
            if len(e) == 2 and text is not None:
                if t == "open 24 hours":
                    got = ("00:00", "23:59")
                else:
                    m = RANGE.match(t)
                    if m:
                        got = (_clock(m[1], m[2], m[3]), _clock(m[4], m[5], m[6]))
            if got:
                ivs.append((gid, e[0], *got))
            elif t != "closed":
                rejects.append((gid, e[0] if e else None, text))
    path = os.path.join(DATA, folder)
    assert _rows(places.place_opening_intervals(spark, path)) == Counter(ivs)
    assert _rows(places.place_hours_rejects(spark, path)) == Counter(rejects)
    groups = defaultdict(list)
    for gid, day, o, c in ivs:
        groups[(gid, o, c)].append(day)
    sched = Counter((g, ", ".join(sorted(d)), o, c) for (g, o, c), d in groups.items())
    assert _rows(places.place_hours(spark, path)) == sched


def test_column_overview(spark):
    path = os.path.join(DATA, "odd")
    got = {(r.table_name, r.column_name): (r.position, r.rows, r.non_null, r.nulls) for r in profiling.column_overview(spark, path).collect()}
    for t in ("places", "place_reviews", "businesses", "business_reviews"):
        df = pd.read_parquet(os.path.join(path, f"{t}.parquet"))
        for i, c in enumerate(df.columns):
            nn = int(df[c].map(lambda v: v is not None and not (isinstance(v, float) and math.isnan(v))).sum())
            assert got[(t, c)] == (i + 1, len(df), nn, len(df) - nn)


def test_pair_grid(spark):
    p = _places("sf0.01").dropna(subset=["avg_rating", "num_of_reviews"])
    x, y = p.avg_rating.to_numpy(float), np.log1p(p.num_of_reviews.to_numpy(float))
    h, _, _ = np.histogram2d(x, y, bins=10)
    want = {(i + 1, j + 1): int(h[i, j]) for i in range(10) for j in range(10) if h[i, j] > 0}
    got = {(r.bin_x, r.bin_y): r["count"] for r in profiling.pair_grid(spark, os.path.join(DATA, "sf0.01")).collect()}
    assert got == want


def test_distinct_counts_approx_error(spark):
    path = os.path.join(DATA, "sf0.01")
    r = pd.read_parquet(os.path.join(path, "place_reviews.parquet"))
    for row in profiling.distinct_counts_approx(spark, path).collect():
        exact = r[row.column_name].dropna().nunique()
        assert abs(row.distinct_estimate - exact) <= (0 if exact <= 100 else 0.05 * exact)


def test_iqr_outliers_approx_rank_bound(spark):
    path = os.path.join(DATA, "sf0.01")
    r = pd.read_parquet(os.path.join(path, "place_reviews.parquet"))
    r["state"] = r.source_file.str.extract(r"(?:^|/)review-([^/]+)/")[0].str.replace("_", " ")
    for row in profiling.iqr_outliers_approx(spark, path).collect():
        g = r[r.state == row.state]
        vals = np.sort(g.rating.dropna().to_numpy(float))
        n = len(vals)
        for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
            ranks = np.nonzero(vals == q)[0]
            assert len(ranks) and min(abs(ranks - p * (n - 1))) <= 0.01 * n + 1
        lo, hi = row.q1 - 1.5 * (row.q3 - row.q1), row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.outliers == int(((vals < lo) | (vals > hi)).sum()) and row.rows == len(g)


def _current(p):
    key = p.assign(
        _n=p.num_of_reviews.fillna(-(2**62)), _r=p.avg_rating.fillna(-1e18),
        _a=p.address.isna(), _m=p.name.isna(),
    ).sort_values(["gmap_id", "_n", "_r", "_a", "address", "_m", "name"], ascending=[True, False, False, True, True, True, True])
    return key.drop_duplicates("gmap_id")


def test_attribute_features_and_ratings(spark):
    p = _places("sf0.01")
    pairs = set()
    for gid, misc in zip(p.gmap_id, p.MISC):
        if misc is not None:
            for t, vals in misc.items():
                for v in vals if vals is not None else []:
                    if v is not None:
                        pairs.add((gid, t, v))
    holders = defaultdict(set)
    for g, t, v in pairs:
        holders[(t, v)].add(g)
    top = sorted(holders, key=lambda k: (-len(holders[k]), k[0], k[1]))[:10]
    names = [f"{t}: {v}" for t, v in top]
    path = os.path.join(DATA, "sf0.01")
    got = {r.gmap_id: (r.attribute_count, r.flags) for r in features.attribute_features(spark, path).collect()}
    assert set(got) == set(p.gmap_id)
    for g, (count, flags) in got.items():
        assert count == sum(1 for x in pairs if x[0] == g)
        assert flags == {n: g in holders[k] for n, k in zip(names, top)}
    rating = dict(zip(_current(p).gmap_id, _current(p).avg_rating))
    for r in features.attribute_ratings(spark, path).collect():
        hs = holders[(r.attribute_type, r.attribute_value)]
        vals = [rating[g] for g in hs if not pd.isna(rating[g])]
        assert r.places == len(hs)
        assert (r.mean_rating is None and not vals) or math.isclose(r.mean_rating, np.mean(vals))


def test_screen_features_matches_pandas(spark):
    path = os.path.join(DATA, "sf0.01")
    table = features._feature_table(spark, path).toPandas()
    got = {r.feature: r for r in features.screen_features(spark, path).collect()}
    feats = list(got)
    for f in feats:
        col = table[f].astype(float)
        assert math.isclose(got[f].null_rate, col.isna().mean(), abs_tol=1e-12)
        assert math.isclose(got[f].variance, col.var(ddof=1), rel_tol=1e-9)
        lab = table[[f, "label"]].dropna().astype(float)
        assert math.isclose(got[f].label_corr, lab[f].corr(lab["label"]), rel_tol=1e-9)
        others = [abs(table[[f, o]].dropna().astype(float).corr().iloc[0, 1]) for o in feats if o != f]
        assert math.isclose(got[f].max_other_corr, np.nanmax(others), rel_tol=1e-9)


def test_published_row_counts(spark):
    path = os.path.join(DATA, "sf0.01")
    got = {r.table_name: r.row_count for r in places.publish_place_tables(spark, path).collect()}
    for name, n in got.items():
        assert getattr(places, name)(spark, path).count() == n
        assert spark.table(name).count() == n
    dim = {r.category_id for r in spark.table("place_category_dim").collect()}
    assert {r.category_id for r in spark.table("place_category_bridge").collect()} <= dim
    got_b = {r.table_name: r.row_count for r in business.normalize_businesses(spark, path).collect()}
    for name, n in got_b.items():
        assert getattr(business, name)(spark, path).count() == n
