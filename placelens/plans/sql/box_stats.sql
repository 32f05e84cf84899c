WITH v AS (SELECT 'avg_rating' AS series, avg_rating AS x FROM places WHERE avg_rating IS NOT NULL
           UNION ALL SELECT 'num_of_reviews', CAST(num_of_reviews AS DOUBLE) FROM places WHERE num_of_reviews IS NOT NULL
           UNION ALL SELECT 'log1p_num_of_reviews', ln(1 + num_of_reviews) FROM places WHERE num_of_reviews IS NOT NULL),
q AS (SELECT series, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY series),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.series, f.q1, f.median, f.q3, min(x) FILTER (WHERE x >= lo AND x <= hi) AS lower_whisker, max(x) FILTER (WHERE x >= lo AND x <= hi) AS upper_whisker,
       count(*) FILTER (WHERE x < lo OR x > hi) AS beyond
FROM f JOIN v USING (series) GROUP BY ALL
