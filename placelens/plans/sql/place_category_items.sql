WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan')
SELECT gmap_id, category_name FROM items
