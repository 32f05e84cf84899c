WITH items AS (SELECT gmap_id, trim(c, ' ') AS category_name FROM (SELECT gmap_id, unnest(category) AS c FROM places) WHERE c IS NOT NULL AND trim(c, ' ') <> '' AND lower(trim(c, ' ')) <> 'nan'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY gmap_id ORDER BY num_of_reviews DESC NULLS LAST, avg_rating DESC NULLS LAST, address ASC NULLS LAST, name ASC NULLS LAST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn, count(*) OVER (PARTITION BY gmap_id) AS snapshot_rows FROM places),
cats AS (SELECT gmap_id, list_sort(list_distinct(list(category_name))) AS categories FROM items GROUP BY gmap_id),
current_places AS (SELECT r.gmap_id, r.name, r.address, r.latitude, r.longitude, r.avg_rating, r.num_of_reviews, coalesce(c.categories, []::VARCHAR[]) AS categories, r.snapshot_rows FROM ranked r LEFT JOIN cats c USING (gmap_id) WHERE r.rn = 1),
place_cats AS (SELECT gmap_id, unnest(categories) AS category_name FROM current_places),
t AS (SELECT row_number() OVER () AS rid, * FROM place_reviews),
tok AS (SELECT rid, lower(unnest(regexp_extract_all(text, '[\p{L}'']+'))) AS word FROM t WHERE text IS NOT NULL),
s AS (SELECT rid, round(sum(score), 9) AS s FROM tok JOIN lexicon USING (word) GROUP BY rid),
labelled AS (SELECT t.*, CASE WHEN coalesce(s.s, 0) > 0 THEN 'positive' WHEN coalesce(s.s, 0) < 0 THEN 'negative' ELSE 'neutral' END AS label FROM t LEFT JOIN s USING (rid) WHERE t.text IS NOT NULL),
c AS (SELECT category_name, count(*) AS labelled, count(*) FILTER (WHERE label = 'positive') AS positive FROM labelled JOIN place_cats USING (gmap_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY positive / labelled DESC, labelled DESC, category_name) AS INTEGER) AS rank, category_name, labelled, positive, positive / labelled AS share FROM c
