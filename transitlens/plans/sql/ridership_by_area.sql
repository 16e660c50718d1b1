WITH t AS (
  SELECT DISTINCT record_id, year, nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(trim(month, ' ' || chr(9) || chr(10) || chr(13)))), 0) AS month_num,
         coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro', 'Unallocated'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro', 'unallocated'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode,
         coalesce(['Adult', 'CTP', 'Senior/ Pensioner', 'Concession', 'School student', 'Child/Youth', 'Employee', 'Other'][list_position(['adult', 'ctp', 'senior/ pensioner', 'concession', 'school student', 'child/youth', 'employee', 'other'], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13)))) AS card_type,
         trips, reporting_unit, loaded_at
  FROM trip_counts
),
a AS (
  SELECT site_code, lga_id FROM site_register AS r
  WHERE entry_id = (SELECT max(entry_id) FROM site_register AS o WHERE o.site_code = r.site_code)
),
v AS (SELECT * REPLACE (trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode) FROM area_mode_survey),
r AS (
  SELECT lga_id, year, sum(trips) AS recorded_trips FROM t LEFT JOIN a ON reporting_unit = site_code
  WHERE year IS NOT NULL AND travel_mode IN ('Bus', 'Train', 'Ferry', 'Light Rail', 'Metro') GROUP BY 1, 2
),
s AS (SELECT lga_id, year, avg(trips_by_mode) AS surveyed_trips FROM v WHERE travel_mode = 'public transport' GROUP BY 1, 2),
n AS (SELECT lga_id, min(lga_name) AS lga_name FROM v GROUP BY 1)
SELECT coalesce(r.lga_id, s.lga_id) AS lga_id, coalesce(r.year, s.year) AS year, lga_name, recorded_trips, surveyed_trips,
       recorded_trips / nullif(surveyed_trips, 0) AS ratio
FROM r FULL JOIN s ON r.lga_id = s.lga_id AND r.year = s.year LEFT JOIN n ON n.lga_id = coalesce(r.lga_id, s.lga_id)
