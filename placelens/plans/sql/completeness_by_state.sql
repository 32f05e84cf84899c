SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, 'user_id' AS feature, count(*) AS total, count(user_id) AS non_null, count(*) - count(user_id) AS nulls FROM place_reviews GROUP BY 1
UNION ALL
SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, 'name' AS feature, count(*) AS total, count(name) AS non_null, count(*) - count(name) AS nulls FROM place_reviews GROUP BY 1
UNION ALL
SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, 'time' AS feature, count(*) AS total, count(time) AS non_null, count(*) - count(time) AS nulls FROM place_reviews GROUP BY 1
UNION ALL
SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, 'rating' AS feature, count(*) AS total, count(rating) AS non_null, count(*) - count(rating) AS nulls FROM place_reviews GROUP BY 1
UNION ALL
SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, 'text' AS feature, count(*) AS total, count(text) AS non_null, count(*) - count(text) AS nulls FROM place_reviews GROUP BY 1
UNION ALL
SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, 'pics' AS feature, count(*) AS total, count(pics) AS non_null, count(*) - count(pics) AS nulls FROM place_reviews GROUP BY 1
UNION ALL
SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, 'resp' AS feature, count(*) AS total, count(resp) AS non_null, count(*) - count(resp) AS nulls FROM place_reviews GROUP BY 1
UNION ALL
SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, 'gmap_id' AS feature, count(*) AS total, count(gmap_id) AS non_null, count(*) - count(gmap_id) AS nulls FROM place_reviews GROUP BY 1
