SELECT gmap_id, name, address, latitude, longitude, avg_rating, num_of_reviews, url FROM places
