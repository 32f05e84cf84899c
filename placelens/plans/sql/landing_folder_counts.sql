WITH f AS (SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS lines, sum(strlen(line) + 1) AS bytes, min(landed_at) AS landed_at
           FROM landing_lines GROUP BY file_path)
SELECT folder, count(DISTINCT file_path) AS files, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(bytes) AS BIGINT) AS bytes, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM f GROUP BY folder
