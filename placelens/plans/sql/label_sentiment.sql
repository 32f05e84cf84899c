WITH t AS (SELECT row_number() OVER () AS rid, * FROM place_reviews),
tok AS (SELECT rid, lower(unnest(regexp_extract_all(text, '[\p{L}'']+'))) AS word FROM t WHERE text IS NOT NULL),
s AS (SELECT rid, round(sum(score), 9) AS s FROM tok JOIN lexicon USING (word) GROUP BY rid),
j AS (SELECT t.user_id, t.gmap_id, t.time, t.rating, CASE WHEN t.text IS NOT NULL THEN coalesce(s.s, 0.0) END AS score FROM t LEFT JOIN s USING (rid))
SELECT user_id, gmap_id, time, rating, score, CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' WHEN score = 0 THEN 'neutral' END AS label FROM j
