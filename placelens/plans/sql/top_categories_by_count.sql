WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan'),
c AS (SELECT category_name, count(DISTINCT gmap_id) AS places FROM items GROUP BY category_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY places DESC, category_name) AS INTEGER) AS rank, category_name, places FROM c)
SELECT rank, category_name, places FROM r WHERE rank <= 10
