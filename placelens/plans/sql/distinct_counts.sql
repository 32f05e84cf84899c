SELECT 'business_id' AS column_name, count(DISTINCT business_id) AS distinct_values FROM businesses
UNION ALL
SELECT 'name' AS column_name, count(DISTINCT name) AS distinct_values FROM businesses
UNION ALL
SELECT 'address' AS column_name, count(DISTINCT address) AS distinct_values FROM businesses
UNION ALL
SELECT 'city' AS column_name, count(DISTINCT city) AS distinct_values FROM businesses
UNION ALL
SELECT 'state' AS column_name, count(DISTINCT state) AS distinct_values FROM businesses
UNION ALL
SELECT 'postal_code' AS column_name, count(DISTINCT postal_code) AS distinct_values FROM businesses
UNION ALL
SELECT 'categories' AS column_name, count(DISTINCT categories) AS distinct_values FROM businesses
