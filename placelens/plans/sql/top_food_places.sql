WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gmap_id ORDER BY num_of_reviews DESC NULLS LAST, avg_rating DESC NULLS LAST, address ASC NULLS LAST, name ASC NULLS LAST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn, count(*) OVER (PARTITION BY gmap_id) AS snapshot_rows FROM places),
cats AS (SELECT gmap_id, list_sort(list_distinct(list(category_name))) AS categories FROM items GROUP BY gmap_id),
current_places AS (SELECT r.gmap_id, r.name, r.address, r.latitude, r.longitude, r.avg_rating, r.num_of_reviews, coalesce(c.categories, []::VARCHAR[]) AS categories, r.snapshot_rows FROM ranked r LEFT JOIN cats c USING (gmap_id) WHERE r.rn = 1),
place_cats AS (SELECT gmap_id, unnest(categories) AS category_name FROM current_places),
food AS (SELECT gmap_id, split_part(address, ',', 1) AS first_segment FROM current_places
         WHERE list_bool_or(list_transform(categories, lambda x: regexp_matches(lower(x), 'restaurant|food|bar|cafe|eatery|diner|bistro')))),
c AS (SELECT first_segment, count(*) AS reviews FROM place_reviews JOIN food USING (gmap_id) WHERE first_segment IS NOT NULL GROUP BY first_segment),
r AS (SELECT CAST(row_number() OVER (ORDER BY reviews DESC, first_segment) AS INTEGER) AS rank, first_segment, reviews FROM c)
SELECT rank, first_segment, reviews FROM r WHERE rank <= 10
