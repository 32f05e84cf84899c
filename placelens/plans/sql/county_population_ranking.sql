SELECT CAST(row_number() OVER (ORDER BY total_population DESC NULLS LAST, state_fips, county_fips) AS INTEGER) AS rank, state_fips, county_fips,
       CASE WHEN contains(county_name, ', ') THEN regexp_extract(county_name, '^(.*), (.*)$', 1) ELSE county_name END AS county,
       CASE WHEN contains(county_name, ', ') THEN regexp_extract(county_name, '^(.*), (.*)$', 2) END AS state_name,
       total_population AS population
FROM county_census
