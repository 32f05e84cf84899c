WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan'),
dim AS (SELECT category_name, CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS category_id FROM (SELECT DISTINCT category_name FROM items))
SELECT gmap_id, category_id FROM items JOIN dim USING (category_name)
