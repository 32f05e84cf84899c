"""Categories written as list text, and competitors nearby against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from placelens.functions.categories import clean_category_list, listed_categories
from placelens.operators.analytics import nearby_competitors

LISTS = [
    (["['Bar', 'Cafe', None]"], ["Bar", "Cafe"]),
    ([" [ \"Joe's\" , 'a \\'b\\' \\\\ \"c\"' ] "], ["Joe's", "a 'b' \\ \"c\""]),
    (["[np.str_('Bar'), np.str_( 'Caf\\xe9' )]"], ["Bar", "Café"]),
    (["'Bar'"], ["Bar"]),
    (["None"], []),
    (["[]"], []),
    (["Bar, Cafe"], ["Bar, Cafe"]),
    (["['Bar', Cafe]"], ["['Bar', Cafe]"]),
    (["['Bar']", "x"], ["['Bar']", "x"]),
    (["[' nan ', ' Bar ']"], ["Bar"]),
    ([None], []),
    (None, None),
]


def test_category_lists_in_text(spark):
    df = spark.createDataFrame([(k, items) for k, (items, _) in enumerate(LISTS)], "k int, items array<string>")
    got = dict(df.select("k", clean_category_list(listed_categories(F.col("items")))).collect())
    assert [got[k] for k in range(len(LISTS))] == [want for _, want in LISTS]


def test_nearby_competitors(spark):
    draw = random.Random(8)
    kinds = [["Restaurant"], ["Thai restaurant"], ["Restaurant", "Bar"], ["Museum"]]
    rows = [(f"p{k}", draw.gauss(40, 0.05), draw.gauss(-74, 0.05), draw.choice([None, 3.0, 4.5]), draw.choice(kinds)) for k in range(150)]
    rows += [("e1", 10.0, 179.99, 4.0, kinds[0]), ("e2", 10.0, -179.99, 5.0, kinds[1]), ("o", 0.0, 0.0, 1.0, kinds[0]), ("n", None, 1.0, 1.0, kinds[0])]
    df = spark.createDataFrame(rows, "gmap_id string, latitude double, longitude double, avg_rating double, categories array<string>")
    used = [r for r in rows if r[4] != ["Museum"] and r[0] not in ("o", "n")]

    def km(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(h))

    got = {r.gmap_id: r for r in nearby_competitors(df).collect()}
    assert set(got) == {r[0] for r in used}
    for a in used:
        near = [(km(a, b), b) for b in used if b is not a and km(a, b) <= 5]
        r = got[a[0]]
        assert (r.restaurants, r.same_kind) == (len(near), sum(bool(set(a[4]) & set(b[4])) for _, b in near))
        assert (r.nearest_km is None) == (not near) and (not near or math.isclose(r.nearest_km, min(near)[0], abs_tol=1e-6))
        rated = [b[3] for _, b in near if b[3] is not None]
        assert (r.mean_rating is None) == (not rated) and (not rated or math.isclose(r.mean_rating, sum(rated) / len(rated)))
    assert got["e1"].restaurants == 1
