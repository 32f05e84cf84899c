WITH r AS (SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, text FROM place_reviews WHERE text IS NOT NULL)
SELECT state, count(*) AS with_text, count(*) FILTER (WHERE regexp_matches(text, '\(Translated[^)]*\)[\s\S]*\(Original\)')) AS translated,
       count(*) FILTER (WHERE regexp_matches(text, '\(Translated[^)]*\)[\s\S]*\(Original\)')) / count(*) AS translated_share
FROM r WHERE state IS NOT NULL GROUP BY state
