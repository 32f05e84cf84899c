SELECT gmap_id, name, address, avg_rating, num_of_reviews FROM places WHERE nullif(regexp_extract(address, ', ([A-Z]{2}) [0-9]{5}, United States', 1), '') = 'NJ'
