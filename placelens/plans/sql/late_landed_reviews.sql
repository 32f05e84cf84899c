WITH r AS (SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, TRY_CAST(regexp_extract(source_file, '/([0-9]+)\.[^/.]+$', 1) AS BIGINT) AS f, time FROM place_reviews),
pf AS (SELECT state, f, max(time) AS mx FROM r WHERE state IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT state, f, max(mx) OVER (PARTITION BY state ORDER BY f NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM pf)
SELECT state, count(*) AS rows, count(time) AS timed, count(*) FILTER (WHERE time < prior) AS late,
       count(*) FILTER (WHERE time < prior) / count(time) AS late_share
FROM r LEFT JOIN pr USING (state, f) WHERE state IS NOT NULL GROUP BY state
