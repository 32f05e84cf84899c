WITH p AS (SELECT gmap_id, address, nullif(regexp_extract(address, ', ([A-Z]{2}) [0-9]{5}, United States', 1), '') AS state, split_part(address, ',', 1) AS first_segment, nullif(trim(regexp_extract(address, '^[^,]*,(.*?), [A-Z]{2} [0-9]{5}, United States', 1), ' '), '') AS locality FROM places)
SELECT gmap_id, address, state, first_segment, locality, nullif(trim(reverse(split_part(reverse(locality), ',', 1)), ' '), '') AS city FROM p
