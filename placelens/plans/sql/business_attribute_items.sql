SELECT business_id, attribute, value, CASE value WHEN 'True' THEN true WHEN 'False' THEN false END AS flag
FROM (SELECT business_id, unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS value FROM businesses WHERE attributes IS NOT NULL)
