SELECT 'latitude' AS col_a, 'latitude' AS col_b, corr(CAST(latitude AS DOUBLE), CAST(latitude AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'latitude' AS col_a, 'longitude' AS col_b, corr(CAST(longitude AS DOUBLE), CAST(latitude AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'latitude' AS col_a, 'avg_rating' AS col_b, corr(CAST(avg_rating AS DOUBLE), CAST(latitude AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'latitude' AS col_a, 'num_of_reviews' AS col_b, corr(CAST(num_of_reviews AS DOUBLE), CAST(latitude AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'longitude' AS col_a, 'latitude' AS col_b, corr(CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'longitude' AS col_a, 'longitude' AS col_b, corr(CAST(longitude AS DOUBLE), CAST(longitude AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'longitude' AS col_a, 'avg_rating' AS col_b, corr(CAST(avg_rating AS DOUBLE), CAST(longitude AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'longitude' AS col_a, 'num_of_reviews' AS col_b, corr(CAST(num_of_reviews AS DOUBLE), CAST(longitude AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'avg_rating' AS col_a, 'latitude' AS col_b, corr(CAST(latitude AS DOUBLE), CAST(avg_rating AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'avg_rating' AS col_a, 'longitude' AS col_b, corr(CAST(longitude AS DOUBLE), CAST(avg_rating AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'avg_rating' AS col_a, 'avg_rating' AS col_b, corr(CAST(avg_rating AS DOUBLE), CAST(avg_rating AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'avg_rating' AS col_a, 'num_of_reviews' AS col_b, corr(CAST(num_of_reviews AS DOUBLE), CAST(avg_rating AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'num_of_reviews' AS col_a, 'latitude' AS col_b, corr(CAST(latitude AS DOUBLE), CAST(num_of_reviews AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'num_of_reviews' AS col_a, 'longitude' AS col_b, corr(CAST(longitude AS DOUBLE), CAST(num_of_reviews AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'num_of_reviews' AS col_a, 'avg_rating' AS col_b, corr(CAST(avg_rating AS DOUBLE), CAST(num_of_reviews AS DOUBLE)) AS corr FROM places
UNION ALL
SELECT 'num_of_reviews' AS col_a, 'num_of_reviews' AS col_b, corr(CAST(num_of_reviews AS DOUBLE), CAST(num_of_reviews AS DOUBLE)) AS corr FROM places
