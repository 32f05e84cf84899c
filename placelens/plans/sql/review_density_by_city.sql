WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gmap_id ORDER BY num_of_reviews DESC NULLS LAST, avg_rating DESC NULLS LAST, address ASC NULLS LAST, name ASC NULLS LAST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn, count(*) OVER (PARTITION BY gmap_id) AS snapshot_rows FROM places),
cats AS (SELECT gmap_id, list_sort(list_distinct(list(category_name))) AS categories FROM items GROUP BY gmap_id),
current_places AS (SELECT r.gmap_id, r.name, r.address, r.latitude, r.longitude, r.avg_rating, r.num_of_reviews, coalesce(c.categories, []::VARCHAR[]) AS categories, r.snapshot_rows FROM ranked r LEFT JOIN cats c USING (gmap_id) WHERE r.rn = 1),
place_cats AS (SELECT gmap_id, unnest(categories) AS category_name FROM current_places),
rest AS (SELECT gmap_id, nullif(trim(reverse(split_part(reverse(loc), ',', 1)), ' '), '') AS city FROM (
           SELECT gmap_id, address, nullif(trim(regexp_extract(address, '^[^,]*,(.*?), [A-Z]{2} [0-9]{5}, United States', 1), ' '), '') AS loc FROM current_places
           WHERE nullif(regexp_extract(address, ', ([A-Z]{2}) [0-9]{5}, United States', 1), '') = 'NJ' AND list_bool_or(list_transform(categories, lambda x: contains(lower(x), 'restaurant'))))),
per AS (SELECT gmap_id, count(*) AS n FROM place_reviews GROUP BY gmap_id),
c AS (SELECT city, count(*) AS restaurants, coalesce(sum(n), 0) AS reviews FROM rest LEFT JOIN per USING (gmap_id) WHERE city IS NOT NULL GROUP BY city),
r AS (SELECT CAST(row_number() OVER (ORDER BY reviews / restaurants DESC, city) AS INTEGER) AS rank, city, restaurants, reviews, reviews / restaurants AS density FROM c WHERE reviews > 0)
SELECT rank, city, restaurants, CAST(reviews AS BIGINT) AS reviews, density FROM r WHERE rank <= 10
