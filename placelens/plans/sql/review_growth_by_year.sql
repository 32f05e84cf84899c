WITH y AS (
  SELECT year(epoch_ms(time)) AS y FROM place_reviews WHERE time IS NOT NULL
  UNION ALL
  SELECT year(try_strptime(date, '%Y-%m-%d %H:%M:%S')) FROM business_reviews
  WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')),
c AS (SELECT CAST(y AS INTEGER) AS year, count(*) AS reviews FROM y WHERE y IS NOT NULL GROUP BY 1)
SELECT a.year, a.reviews, b.reviews AS previous,
       CASE WHEN b.reviews IS NOT NULL THEN 100.0 * (a.reviews - b.reviews) / b.reviews END AS growth_pct,
       CASE WHEN b.reviews IS NOT NULL THEN 100.0 * (a.reviews - b.reviews) / b.reviews > 10 END AS target_met
FROM c a LEFT JOIN c b ON b.year = a.year - 1
