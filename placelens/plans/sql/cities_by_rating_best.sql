WITH r AS (SELECT business_id, trim(city, ' ') AS city FROM businesses
  WHERE list_contains(list_transform(string_split(categories, ','), lambda x: trim(x, ' ')), 'Restaurants') AND trim(city, ' ') <> ''),
s AS (SELECT city, count(*) AS reviews, avg(stars) AS mean_stars FROM business_reviews JOIN r USING (business_id) GROUP BY city),
k AS (SELECT CAST(row_number() OVER (ORDER BY round(mean_stars, 9) DESC, city) AS INTEGER) AS rank, city, mean_stars, reviews FROM s)
SELECT rank, city, mean_stars, reviews FROM k WHERE rank <= 10
