WITH c AS (SELECT last_day(epoch_ms(time)) AS month_end, count(*) AS n FROM place_reviews WHERE time IS NOT NULL GROUP BY 1),
cal AS (SELECT last_day(d) AS month_end FROM (SELECT unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS d FROM c))
SELECT cal.month_end, coalesce(c.n, 0) AS reviews FROM cal LEFT JOIN c USING (month_end)
