SELECT 'map' AS source, CAST(NULL AS VARCHAR) AS review_key, gmap_id AS target_id, user_id, CAST(rating AS DOUBLE) AS stars, text, epoch_ms(time) AS review_time FROM place_reviews
UNION ALL
SELECT 'business', review_id, business_id, user_id, CAST(stars AS DOUBLE), text,
       CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END
FROM business_reviews
