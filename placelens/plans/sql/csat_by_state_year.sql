WITH t AS (SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, CAST(year(epoch_ms(time)) AS INTEGER) AS year, rating FROM place_reviews)
SELECT state, year, count(*) AS rated, count(*) FILTER (WHERE rating IN (4, 5)) AS positive,
       100.0 * count(*) FILTER (WHERE rating IN (4, 5)) / count(*) AS csat
FROM t WHERE state IS NOT NULL AND year IS NOT NULL AND rating IS NOT NULL GROUP BY state, year
