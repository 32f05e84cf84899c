WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gmap_id ORDER BY num_of_reviews DESC NULLS LAST, avg_rating DESC NULLS LAST, address ASC NULLS LAST, name ASC NULLS LAST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn, count(*) OVER (PARTITION BY gmap_id) AS snapshot_rows FROM places),
cats AS (SELECT gmap_id, list_sort(list_distinct(list(category_name))) AS categories FROM items GROUP BY gmap_id),
current_places AS (SELECT r.gmap_id, r.name, r.address, r.latitude, r.longitude, r.avg_rating, r.num_of_reviews, coalesce(c.categories, []::VARCHAR[]) AS categories, r.snapshot_rows FROM ranked r LEFT JOIN cats c USING (gmap_id) WHERE r.rn = 1),
place_cats AS (SELECT gmap_id, unnest(categories) AS category_name FROM current_places),
rest AS (SELECT gmap_id, nullif(regexp_extract(address, ', ([A-Z]{2}) [0-9]{5}, United States', 1), '') AS state, nullif(trim(reverse(split_part(reverse(nullif(trim(regexp_extract(address, '^[^,]*,(.*?), [A-Z]{2} [0-9]{5}, United States', 1), ' '), '')), ',', 1)), ' '), '') AS city FROM current_places
         WHERE list_bool_or(list_transform(categories, lambda x: contains(lower(x), 'restaurant')))),
placed AS (SELECT r.gmap_id, cc.state_fips, cc.county_fips FROM rest r JOIN (SELECT DISTINCT state, city, state_fips, county_fips FROM city_counties) cc ON cc.state = r.state AND cc.city = r.city),
per AS (SELECT gmap_id, count(*) AS n FROM place_reviews GROUP BY gmap_id),
c AS (SELECT state_fips, county_fips, count(*) AS restaurants, CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews FROM placed LEFT JOIN per USING (gmap_id) GROUP BY 1, 2),
j AS (SELECT c.*, reviews / restaurants AS reviews_per_restaurant, k.total_population AS population,
             CASE WHEN k.total_population > 0 THEN 10000.0 * restaurants / k.total_population END AS restaurants_per_10k,
             CASE WHEN k.median_household_income >= 0 THEN k.median_household_income END AS median_household_income
      FROM c LEFT JOIN (SELECT DISTINCT * FROM county_census) k USING (state_fips, county_fips))
SELECT CAST(row_number() OVER (ORDER BY reviews_per_restaurant DESC, state_fips, county_fips) AS INTEGER) AS rank, state_fips, county_fips, restaurants, reviews, reviews_per_restaurant, population, restaurants_per_10k, median_household_income FROM j
