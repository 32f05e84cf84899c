WITH r AS (SELECT gmap_id, epoch_ms(time) AS ts, rating FROM place_reviews WHERE time IS NOT NULL AND epoch_ms(time) <= TIMESTAMP '2021-10-01 00:00:00'),
a AS (SELECT gmap_id, count(*) AS reviews, min(ts) AS first_review, stddev_samp(rating) AS rating_std FROM r GROUP BY 1),
b AS (SELECT *, CAST(floor(epoch(TIMESTAMP '2021-10-01 00:00:00' - first_review) / 86400) AS INTEGER) AS age_days FROM a)
SELECT gmap_id, reviews, first_review, age_days, rating_std, CASE WHEN age_days <> 0 THEN reviews * 365.25 / age_days END AS reviews_per_year FROM b
