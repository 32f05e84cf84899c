WITH e AS (SELECT business_id, unnest(map_keys(hours)) AS day, unnest(map_values(hours)) AS txt FROM businesses WHERE hours IS NOT NULL),
p AS (SELECT business_id, day,
             lpad(regexp_extract(txt, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 1), 2, '0') || ':' || lpad(regexp_extract(txt, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 2), 2, '0') AS open_time,
             lpad(regexp_extract(txt, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 3), 2, '0') || ':' || lpad(regexp_extract(txt, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 4), 2, '0') AS close_time
      FROM e WHERE regexp_matches(txt, '^[0-9]{1,2}:[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}$'))
SELECT business_id, array_to_string(list_sort(list(day)), ', ') AS days, open_time, close_time FROM p GROUP BY business_id, open_time, close_time
