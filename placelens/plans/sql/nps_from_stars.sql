WITH t AS (SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, rating FROM place_reviews)
SELECT state, count(*) AS answers, count(*) FILTER (WHERE rating = 5) AS promoters, count(*) FILTER (WHERE rating IN (1, 2, 3)) AS detractors,
       100.0 * (count(*) FILTER (WHERE rating = 5) - count(*) FILTER (WHERE rating IN (1, 2, 3))) / count(*) AS nps
FROM t WHERE state IS NOT NULL AND rating IS NOT NULL GROUP BY state
