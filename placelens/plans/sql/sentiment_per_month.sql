WITH t AS (SELECT row_number() OVER () AS rid, * FROM place_reviews),
tok AS (SELECT rid, lower(unnest(regexp_extract_all(text, '[\p{L}'']+'))) AS word FROM t WHERE text IS NOT NULL),
s AS (SELECT rid, round(sum(score), 9) AS s FROM tok JOIN lexicon USING (word) GROUP BY rid),
labelled AS (SELECT t.*, CASE WHEN coalesce(s.s, 0) > 0 THEN 'positive' WHEN coalesce(s.s, 0) < 0 THEN 'negative' ELSE 'neutral' END AS label FROM t LEFT JOIN s USING (rid) WHERE t.text IS NOT NULL)
SELECT last_day(epoch_ms(time)) AS month_end, count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'neutral') AS neutral, count(*) FILTER (WHERE label = 'negative') AS negative
FROM labelled WHERE time IS NOT NULL GROUP BY 1
