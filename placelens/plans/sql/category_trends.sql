WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gmap_id ORDER BY num_of_reviews DESC NULLS LAST, avg_rating DESC NULLS LAST, address ASC NULLS LAST, name ASC NULLS LAST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn, count(*) OVER (PARTITION BY gmap_id) AS snapshot_rows FROM places),
cats AS (SELECT gmap_id, list_sort(list_distinct(list(category_name))) AS categories FROM items GROUP BY gmap_id),
current_places AS (SELECT r.gmap_id, r.name, r.address, r.latitude, r.longitude, r.avg_rating, r.num_of_reviews, coalesce(c.categories, []::VARCHAR[]) AS categories, r.snapshot_rows FROM ranked r LEFT JOIN cats c USING (gmap_id) WHERE r.rn = 1),
place_cats AS (SELECT gmap_id, unnest(categories) AS category_name FROM current_places),
y AS (SELECT category_name, CAST(year(epoch_ms(time)) AS INTEGER) AS year, count(*) AS n FROM place_reviews JOIN place_cats USING (gmap_id) WHERE time IS NOT NULL GROUP BY 1, 2),
b AS (SELECT category_name, min(year) AS first_year, max(year) AS last_year FROM y GROUP BY 1),
filled AS (SELECT b.category_name, b.first_year, b.last_year, g.year, coalesce(y.n, 0) AS n
           FROM b, LATERAL (SELECT unnest(generate_series(b.first_year, b.last_year)) AS year) g
           LEFT JOIN y ON y.category_name = b.category_name AND y.year = g.year)
SELECT category_name, first_year, last_year, CAST(last_year - first_year + 1 AS INTEGER) AS years,
       CASE WHEN last_year > first_year THEN regr_slope(n, year) END AS slope,
       CASE WHEN last_year > first_year AND regr_slope(n, year) > 1e-12 THEN 'growing' WHEN last_year > first_year AND regr_slope(n, year) < -1e-12 THEN 'declining' ELSE 'flat' END AS trend
FROM filled GROUP BY category_name, first_year, last_year
