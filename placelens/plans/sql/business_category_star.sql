WITH items AS (SELECT business_id, trim(c, ' ') AS category_name FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM businesses) WHERE trim(c, ' ') <> ''),
dim AS (SELECT category_name, CAST(row_number() OVER (ORDER BY category_name) AS INTEGER) AS category_id FROM (SELECT DISTINCT category_name FROM items))
SELECT p.business_id, p.category_name, d.category_id, b.name, b.city, b.state, b.stars, b.review_count
FROM (SELECT DISTINCT business_id, category_name FROM items) p JOIN dim d USING (category_name) JOIN businesses b USING (business_id)
