WITH f AS (
SELECT upper(trim(state, ' ')) AS state, 'stars' AS column_name, quantile_cont(stars, 0.25) AS q1, quantile_cont(stars, 0.75) AS q3, quantile_cont(stars, 0.75) - quantile_cont(stars, 0.25) AS iqr, quantile_cont(stars, 0.25) - 1.5 * (quantile_cont(stars, 0.75) - quantile_cont(stars, 0.25)) AS lower_fence, quantile_cont(stars, 0.75) + 1.5 * (quantile_cont(stars, 0.75) - quantile_cont(stars, 0.25)) AS upper_fence, count(*) AS rows FROM businesses GROUP BY 1
UNION ALL
SELECT upper(trim(state, ' ')) AS state, 'review_count' AS column_name, quantile_cont(review_count, 0.25) AS q1, quantile_cont(review_count, 0.75) AS q3, quantile_cont(review_count, 0.75) - quantile_cont(review_count, 0.25) AS iqr, quantile_cont(review_count, 0.25) - 1.5 * (quantile_cont(review_count, 0.75) - quantile_cont(review_count, 0.25)) AS lower_fence, quantile_cont(review_count, 0.75) + 1.5 * (quantile_cont(review_count, 0.75) - quantile_cont(review_count, 0.25)) AS upper_fence, count(*) AS rows FROM businesses GROUP BY 1
),
v AS (SELECT upper(trim(state, ' ')) AS state, 'stars' AS column_name, CAST(stars AS DOUBLE) AS x FROM businesses UNION ALL SELECT upper(trim(state, ' ')), 'review_count', CAST(review_count AS DOUBLE) FROM businesses)
SELECT f.state, f.column_name, f.q1, f.q3, f.iqr, f.lower_fence, f.upper_fence, count(*) FILTER (WHERE v.x < f.lower_fence OR v.x > f.upper_fence) AS outliers, f.rows, 100.0 * count(*) FILTER (WHERE v.x < f.lower_fence OR v.x > f.upper_fence) / f.rows AS outlier_pct
FROM f JOIN v ON v.state IS NOT DISTINCT FROM f.state AND v.column_name = f.column_name GROUP BY f.state, f.column_name, f.q1, f.q3, f.iqr, f.lower_fence, f.upper_fence, f.rows
