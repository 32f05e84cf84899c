SELECT user_id, gmap_id, time, rating, text, min(name) AS name, min(source_file) AS source_file, count(*) AS copies
FROM place_reviews GROUP BY user_id, gmap_id, time, rating, text
