"""Place normalisation: categories, attributes, hours, addresses and the current snapshot."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from placelens.functions.address import with_address_parts
from placelens.operators import places as P
from placelens.operators.relational import assign_ids

SCHEMA = (
    "gmap_id string, name string, address string, latitude double, longitude double, avg_rating double, "
    "num_of_reviews bigint, category array<string>, hours array<array<string>>, "
    "MISC struct<Service: array<string>, Offers: array<string>, Crowd: array<string>, Payments: array<string>>, "
    "state string, relative_results array<string>, url string"
)


def place(gid, category=None, hours=None, misc=None, name="n", address=None, rating=None, reviews=None):
    return (gid, name, address, None, None, rating, reviews, category, hours, misc, None, None, None)


def test_category_items_and_ids(spark):
    rows = [
        place("p1", [" Cafe ", "NaN", "", None, "nan"]),
        place("p2", ["Bar", "Bar", "bar\t"]),
        place("p3", None),
        place("p4", []),
        place("p5", ["bar"]),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    items = sorted(tuple(r) for r in P.category_items(df).collect())
    assert items == [("p1", "Cafe"), ("p2", "Bar"), ("p2", "Bar"), ("p2", "bar\t"), ("p5", "bar")]
    dim, bridge = P.category_tables(df)
    assert {r.category_name: r.category_id for r in dim.collect()} == {"Bar": 1, "Cafe": 2, "bar": 3, "bar\t": 4}
    assert sorted(tuple(r) for r in bridge.collect()) == [("p1", 2), ("p2", 1), ("p2", 1), ("p2", 4), ("p5", 3)]


def test_attributes_golden(spark):
    misc = (["Takeout", "Delivery"], ["Takeout"], [], None)
    df = spark.createDataFrame([place("p", misc=misc), place("q", misc=None)], SCHEMA)
    types, values, bridge = P.attribute_tables(df)
    assert {r.attribute_type: r.attribute_type_id for r in types.collect()} == {"Offers": 1, "Service": 2}
    assert {r.attribute_value: r.attribute_value_id for r in values.collect()} == {"Delivery": 1, "Takeout": 2}
    assert sorted(tuple(r) for r in bridge.collect()) == [("p", 1, 2), ("p", 2, 1), ("p", 2, 2)]


def test_null_attribute_value_takes_first_id(spark):
    df = spark.createDataFrame([place("p", misc=(["A", None], None, None, None))], SCHEMA)
    types, values, bridge = P.attribute_tables(df)
    assert {r.attribute_value: r.attribute_value_id for r in values.collect()} == {None: 1, "A": 2}
    assert [tuple(r) for r in bridge.collect()] == [("p", 1, 2)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("9AM–5PM", ("09:00", "17:00")),
        ("7:30 am-12 pm", ("07:30", "12:00")),
        ("6PM–2AM", ("18:00", "02:00")),
        ("11AM–12AM", ("11:00", "00:00")),
        ("Open 24 hours", ("00:00", "23:59")),
        ("11AM–2PM, 5PM–9PM", ("11:00", "14:00")),
        ("  9 AM–5 PM ", ("09:00", "17:00")),
        ("Closed", None),
        ("5–10PM", None),
        ("9AM – 5PM", None),
        ("9 AM – 5 PM", None),
    ],
)
def test_hours_grammar(spark, text, expected):
    df = spark.createDataFrame([place("p", hours=[["Monday", text]])], SCHEMA)
    got = [(r.open_time, r.close_time) for r in P.opening_intervals(df).collect()]
    assert got == ([expected] if expected else [])
    rejects = P.hours_rejects(df).count()
    assert rejects == (0 if expected or text == "Closed" else 1)


def test_hours_odd_entries_and_schedule(spark):
    hours = [["Monday", "9AM–5PM"], ["Tuesday", "9AM–5PM"], ["Friday", "9AM–5PM"], ["Sunday"], ["Saturday", None], None,
             ["Thursday", "Closed", "x"]]
    df = spark.createDataFrame([place("p", hours=hours), place("p", hours=hours), place("q", hours=None)], SCHEMA)
    sched = [tuple(r) for r in P.weekly_schedule(P.opening_intervals(df)).collect()]
    assert sched == [("p", "Friday, Friday, Monday, Monday, Tuesday, Tuesday", "09:00", "17:00")]
    rej = sorted((r.day or "", r.text or "") for r in P.hours_rejects(df).collect())
    assert rej == [("", ""), ("", ""), ("Saturday", ""), ("Saturday", ""), ("Sunday", ""), ("Sunday", "")]


def test_address_parts(spark):
    # Made-up addresses for the test, including partial and malformed ones.
    rows = [
        ("Blue Fork, 1 Main St, Newark, NJ 07102, United States",),
        ("Blue Fork, 1 Main St, Newark, NJ 07102",),
        ("1 Main St, Newark, nj 07102, United States",),
        ("Newark, NJ 07102, United States",),
        ("No commas here",),
        (None,),
    ]
    df = with_address_parts(spark.createDataFrame(rows, "address string"))
    got = [(r.state, r.first_segment, r.locality, r.city) for r in df.collect()]
    assert got == [
        ("NJ", "Blue Fork", "1 Main St, Newark", "Newark"),
        (None, "Blue Fork", None, None),
        (None, "1 Main St", None, None),
        ("NJ", "Newark", None, None),
        (None, "No commas here", None, None),
        (None, None, None, None),
    ]


def test_current_places_picks_latest_snapshot(spark):
    # Made-up snapshots of two places for the test.
    rows = [
        place("p", ["Cafe"], name="old", address="b", rating=4.0, reviews=10),
        place("p", ["Bar", "Cafe"], name="new", address="a", rating=4.5, reviews=12),
        place("p", None, name="tie", address="c", rating=4.5, reviews=12),
        place("q", None, name="only", reviews=None),
        place("q", None, name="only", reviews=None),
    ]
    cur = {r.gmap_id: r for r in P.current_places(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (cur["p"].name, cur["p"].categories, cur["p"].snapshot_rows) == ("new", ["Bar", "Cafe"], 3)
    assert (cur["q"].name, cur["q"].categories, cur["q"].snapshot_rows) == ("only", [], 2)


def test_assign_ids_dense_over_many_partitions(spark):
    keys = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    ids = assign_ids(keys, "k", "id", partitions=7).orderBy("k").collect()
    assert [r.id for r in ids] == list(range(1, 5001))
    assert ids[0].k == "k00000"
