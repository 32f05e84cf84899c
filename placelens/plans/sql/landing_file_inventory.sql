SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, lower(regexp_extract(file_path, '([^.]*)$', 1)) AS extension,
       count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes, min(landed_at) AS landed_at
FROM landing_lines GROUP BY file_path
