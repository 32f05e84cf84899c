SELECT user_id, gmap_id, time, rating, text FROM place_reviews
WHERE gmap_id IN (SELECT gmap_id FROM places WHERE nullif(regexp_extract(address, ', ([A-Z]{2}) [0-9]{5}, United States', 1), '') = 'NJ')
