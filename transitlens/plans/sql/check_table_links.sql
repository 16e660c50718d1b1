WITH t AS (
  SELECT DISTINCT record_id, year, nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(trim(month, ' ' || chr(9) || chr(10) || chr(13)))), 0) AS month_num,
         coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro', 'Unallocated'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro', 'unallocated'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode,
         coalesce(['Adult', 'CTP', 'Senior/ Pensioner', 'Concession', 'School student', 'Child/Youth', 'Employee', 'Other'][list_position(['adult', 'ctp', 'senior/ pensioner', 'concession', 'school student', 'child/youth', 'employee', 'other'], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13)))) AS card_type,
         trips, reporting_unit, loaded_at
  FROM trip_counts
),
v AS (SELECT * REPLACE (trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode) FROM area_mode_survey),
f AS (
  SELECT year, coalesce(['Adult', 'CTP', 'Senior/ Pensioner', 'Concession', 'School student', 'Child/Youth', 'Employee'][list_position(['adult', 'ctp', 'senior/ pensioner', 'concession', 'school student', 'child/youth', 'employee'], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13)))) AS card_type, coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode, trim(distance_band, ' ' || chr(9) || chr(10) || chr(13)) AS distance_band,
         round(fare_nominal, 2)::DECIMAL(5,2) AS fare_nominal, round(weekday_cap, 2)::DECIMAL(5,2) AS weekday_cap, round(weekly_cap, 2)::DECIMAL(5,2) AS weekly_cap
  FROM fare_schedule
),
paid AS (SELECT year, travel_mode, CASE card_type WHEN 'CTP' THEN 'Adult' ELSE card_type END AS card FROM t),
priced AS (SELECT year, travel_mode, CASE card_type WHEN 'CTP' THEN 'Adult' ELSE card_type END AS card FROM f),
units AS (SELECT reporting_unit AS site_code FROM t),
stations AS (SELECT station_code AS site_code FROM hourly_counts),
profiles AS (SELECT trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name FROM area_profile)
SELECT 'unit' AS link, count(*) AS rows, count(*) FILTER (NOT full_key) AS null_rows, count(*) FILTER (full_key AND NOT found) AS unmatched_rows,
       count(DISTINCT key) FILTER (full_key) AS keys, count(DISTINCT key) FILTER (full_key AND NOT found) AS unmatched_keys
FROM (SELECT site_code IS NOT NULL AS full_key, EXISTS (SELECT 1 FROM site_register AS o WHERE o.site_code = r.site_code) AS found, concat_ws('|', site_code) AS key FROM units AS r) AS x
UNION ALL
SELECT 'station' AS link, count(*) AS rows, count(*) FILTER (NOT full_key) AS null_rows, count(*) FILTER (full_key AND NOT found) AS unmatched_rows,
       count(DISTINCT key) FILTER (full_key) AS keys, count(DISTINCT key) FILTER (full_key AND NOT found) AS unmatched_keys
FROM (SELECT site_code IS NOT NULL AS full_key, EXISTS (SELECT 1 FROM site_register AS o WHERE o.site_code = r.site_code) AS found, concat_ws('|', site_code) AS key FROM stations AS r) AS x
UNION ALL
SELECT 'site_area' AS link, count(*) AS rows, count(*) FILTER (NOT full_key) AS null_rows, count(*) FILTER (full_key AND NOT found) AS unmatched_rows,
       count(DISTINCT key) FILTER (full_key) AS keys, count(DISTINCT key) FILTER (full_key AND NOT found) AS unmatched_keys
FROM (SELECT lga_id IS NOT NULL AS full_key, EXISTS (SELECT 1 FROM v AS o WHERE o.lga_id = r.lga_id) AS found, concat_ws('|', lga_id) AS key FROM site_register AS r) AS x
UNION ALL
SELECT 'profile_area' AS link, count(*) AS rows, count(*) FILTER (NOT full_key) AS null_rows, count(*) FILTER (full_key AND NOT found) AS unmatched_rows,
       count(DISTINCT key) FILTER (full_key) AS keys, count(DISTINCT key) FILTER (full_key AND NOT found) AS unmatched_keys
FROM (SELECT lga_name IS NOT NULL AS full_key, EXISTS (SELECT 1 FROM v AS o WHERE o.lga_name = r.lga_name) AS found, concat_ws('|', lga_name) AS key FROM profiles AS r) AS x
UNION ALL
SELECT 'fare' AS link, count(*) AS rows, count(*) FILTER (NOT full_key) AS null_rows, count(*) FILTER (full_key AND NOT found) AS unmatched_rows,
       count(DISTINCT key) FILTER (full_key) AS keys, count(DISTINCT key) FILTER (full_key AND NOT found) AS unmatched_keys
FROM (SELECT year IS NOT NULL AND travel_mode IS NOT NULL AND card IS NOT NULL AS full_key, EXISTS (SELECT 1 FROM priced AS o WHERE o.year = r.year AND o.travel_mode = r.travel_mode AND o.card = r.card) AS found, concat_ws('|', year, travel_mode, card) AS key FROM paid AS r) AS x
