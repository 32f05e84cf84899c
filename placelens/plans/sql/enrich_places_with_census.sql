WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gmap_id ORDER BY num_of_reviews DESC NULLS LAST, avg_rating DESC NULLS LAST, address ASC NULLS LAST, name ASC NULLS LAST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn, count(*) OVER (PARTITION BY gmap_id) AS snapshot_rows FROM places),
cats AS (SELECT gmap_id, list_sort(list_distinct(list(category_name))) AS categories FROM items GROUP BY gmap_id),
current_places AS (SELECT r.gmap_id, r.name, r.address, r.latitude, r.longitude, r.avg_rating, r.num_of_reviews, coalesce(c.categories, []::VARCHAR[]) AS categories, r.snapshot_rows FROM ranked r LEFT JOIN cats c USING (gmap_id) WHERE r.rn = 1),
place_cats AS (SELECT gmap_id, unnest(categories) AS category_name FROM current_places),
p AS (SELECT gmap_id, nullif(regexp_extract(address, ', ([A-Z]{2}) [0-9]{5}, United States', 1), '') AS state, nullif(trim(reverse(split_part(reverse(nullif(trim(regexp_extract(address, '^[^,]*,(.*?), [A-Z]{2} [0-9]{5}, United States', 1), ' '), '')), ',', 1)), ' '), '') AS city FROM current_places)
SELECT p.gmap_id, p.state, p.city, cc.state_fips, cc.county_fips,
       CASE WHEN c.median_household_income >= 0 THEN c.median_household_income END AS median_household_income,
       CASE WHEN c.median_home_value >= 0 THEN c.median_home_value END AS median_home_value,
       c.total_population AS county_population
FROM p LEFT JOIN (SELECT DISTINCT state, city, state_fips, county_fips FROM city_counties) cc ON cc.state = p.state AND cc.city = p.city
LEFT JOIN (SELECT DISTINCT * FROM county_census) c ON c.state_fips = cc.state_fips AND c.county_fips = cc.county_fips
