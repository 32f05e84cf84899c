SELECT 'latitude' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, (SELECT count(*) FROM places WHERE CAST(latitude AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(latitude AS DOUBLE) > q3 + 1.5 * (q3 - q1)) AS outliers, (SELECT count(*) FROM places) AS rows, 100.0 * (SELECT count(*) FROM places WHERE CAST(latitude AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(latitude AS DOUBLE) > q3 + 1.5 * (q3 - q1)) / (SELECT count(*) FROM places) AS outlier_pct FROM (SELECT quantile_cont(CAST(latitude AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(latitude AS DOUBLE), 0.75) AS q3 FROM places)
UNION ALL
SELECT 'longitude' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, (SELECT count(*) FROM places WHERE CAST(longitude AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(longitude AS DOUBLE) > q3 + 1.5 * (q3 - q1)) AS outliers, (SELECT count(*) FROM places) AS rows, 100.0 * (SELECT count(*) FROM places WHERE CAST(longitude AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(longitude AS DOUBLE) > q3 + 1.5 * (q3 - q1)) / (SELECT count(*) FROM places) AS outlier_pct FROM (SELECT quantile_cont(CAST(longitude AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(longitude AS DOUBLE), 0.75) AS q3 FROM places)
UNION ALL
SELECT 'avg_rating' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, (SELECT count(*) FROM places WHERE CAST(avg_rating AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(avg_rating AS DOUBLE) > q3 + 1.5 * (q3 - q1)) AS outliers, (SELECT count(*) FROM places) AS rows, 100.0 * (SELECT count(*) FROM places WHERE CAST(avg_rating AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(avg_rating AS DOUBLE) > q3 + 1.5 * (q3 - q1)) / (SELECT count(*) FROM places) AS outlier_pct FROM (SELECT quantile_cont(CAST(avg_rating AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(avg_rating AS DOUBLE), 0.75) AS q3 FROM places)
UNION ALL
SELECT 'num_of_reviews' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence, (SELECT count(*) FROM places WHERE CAST(num_of_reviews AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(num_of_reviews AS DOUBLE) > q3 + 1.5 * (q3 - q1)) AS outliers, (SELECT count(*) FROM places) AS rows, 100.0 * (SELECT count(*) FROM places WHERE CAST(num_of_reviews AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(num_of_reviews AS DOUBLE) > q3 + 1.5 * (q3 - q1)) / (SELECT count(*) FROM places) AS outlier_pct FROM (SELECT quantile_cont(CAST(num_of_reviews AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(num_of_reviews AS DOUBLE), 0.75) AS q3 FROM places)
