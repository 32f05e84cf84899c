SELECT rating, count(*) AS reviews FROM place_reviews WHERE rating IS NOT NULL GROUP BY rating
