SELECT CAST(year(epoch_ms(time)) AS INTEGER) AS year, count(*) AS reviews FROM place_reviews WHERE time IS NOT NULL GROUP BY 1
