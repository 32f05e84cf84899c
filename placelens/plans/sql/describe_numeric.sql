SELECT 'latitude' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan(CAST(latitude AS DOUBLE)) THEN NULL ELSE CAST(latitude AS DOUBLE) END AS x FROM places)
UNION ALL
SELECT 'longitude' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan(CAST(longitude AS DOUBLE)) THEN NULL ELSE CAST(longitude AS DOUBLE) END AS x FROM places)
UNION ALL
SELECT 'avg_rating' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan(CAST(avg_rating AS DOUBLE)) THEN NULL ELSE CAST(avg_rating AS DOUBLE) END AS x FROM places)
UNION ALL
SELECT 'num_of_reviews' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT CASE WHEN isnan(CAST(num_of_reviews AS DOUBLE)) THEN NULL ELSE CAST(num_of_reviews AS DOUBLE) END AS x FROM places)
