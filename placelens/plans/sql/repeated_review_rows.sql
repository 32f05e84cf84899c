SELECT user_id, gmap_id, time, rating, text, source_file, count(*) AS copies FROM place_reviews
GROUP BY user_id, name, time, rating, text, pics, resp, gmap_id, source_file HAVING count(*) > 1
