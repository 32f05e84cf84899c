WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gmap_id ORDER BY num_of_reviews DESC NULLS LAST, avg_rating DESC NULLS LAST, address ASC NULLS LAST, name ASC NULLS LAST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn, count(*) OVER (PARTITION BY gmap_id) AS snapshot_rows FROM places),
cats AS (SELECT gmap_id, list_sort(list_distinct(list(category_name))) AS categories FROM items GROUP BY gmap_id),
current_places AS (SELECT r.gmap_id, r.name, r.address, r.latitude, r.longitude, r.avg_rating, r.num_of_reviews, coalesce(c.categories, []::VARCHAR[]) AS categories, r.snapshot_rows FROM ranked r LEFT JOIN cats c USING (gmap_id) WHERE r.rn = 1),
place_cats AS (SELECT gmap_id, unnest(categories) AS category_name FROM current_places),
star AS (SELECT p.gmap_id, p.category_name, c.avg_rating, c.num_of_reviews FROM place_cats p JOIN current_places c USING (gmap_id)),
st AS (SELECT category_name, max(num_of_reviews) AS mx, avg(avg_rating) AS mean FROM star GROUP BY 1)
SELECT gmap_id, category_name, CASE WHEN mx <> 0 THEN num_of_reviews / mx END AS review_share, mean AS category_mean, avg_rating - mean AS rating_deviation
FROM star JOIN st USING (category_name)
