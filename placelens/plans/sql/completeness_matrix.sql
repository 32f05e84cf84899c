WITH t AS (SELECT CASE WHEN regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1) <> '' THEN replace(regexp_extract(source_file, '(?:^|/)review-([^/]+)/', 1), '_', ' ') END AS state, * FROM place_reviews),
c AS (SELECT state, count(*) AS total, count(user_id) AS user_id, count(name) AS name, count(time) AS time, count(rating) AS rating, count(text) AS text, count(pics) AS pics, count(resp) AS resp, count(gmap_id) AS gmap_id FROM t WHERE state IS NOT NULL GROUP BY state),
l AS (UNPIVOT c ON user_id, name, time, rating, text, pics, resp, gmap_id INTO NAME feature VALUE non_null),
m AS (SELECT state, feature, 'total' AS metric, total AS v FROM l UNION ALL SELECT state, feature, 'non_null', non_null FROM l UNION ALL SELECT state, feature, 'null', total - non_null FROM l)
SELECT feature, metric, map_from_entries(list((state, v))) AS by_state FROM m GROUP BY feature, metric
