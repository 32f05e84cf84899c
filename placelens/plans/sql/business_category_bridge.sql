WITH items AS (SELECT business_id, trim(c, ' ') AS category_name FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM businesses) WHERE trim(c, ' ') <> ''),
dim AS (SELECT category_name, CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS category_id FROM (SELECT DISTINCT category_name FROM items))
SELECT business_id, category_id FROM items JOIN dim USING (category_name)
