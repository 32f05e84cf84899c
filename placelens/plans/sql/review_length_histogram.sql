WITH b(i, lower, upper) AS (VALUES (1, 0, 1), (2, 1, 50), (3, 50, 100), (4, 100, 200), (5, 200, 500), (6, 500, 1000), (7, 1000, 5000), (8, 5000, NULL)),
l AS (SELECT length(coalesce(text, '')) AS n FROM place_reviews),
c AS (SELECT b.i, count(l.n) AS count FROM b LEFT JOIN l ON l.n >= b.lower AND (b.upper IS NULL OR l.n < b.upper) GROUP BY b.i)
SELECT CAST(b.lower AS BIGINT) AS lower, CAST(b.upper AS BIGINT) AS upper, c.count FROM b JOIN c USING (i)
