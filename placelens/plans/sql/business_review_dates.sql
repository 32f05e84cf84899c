WITH d AS (SELECT review_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS review_time FROM business_reviews)
SELECT review_id, review_time, CAST(year(review_time) AS INTEGER) AS year, last_day(review_time) AS month_end FROM d
