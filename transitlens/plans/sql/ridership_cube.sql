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
p AS (SELECT year, travel_mode, card_type, lga_id, reporting_unit, trips FROM t LEFT JOIN a ON reporting_unit = site_code)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(travel_mode) = 0 THEN 'travel_mode' END,
       CASE WHEN grouping(card_type) = 0 THEN 'card_type' END, CASE WHEN grouping(lga_id) = 0 THEN 'lga_id' END), ''), 'total') AS level,
       year, travel_mode, card_type, lga_id, count(*) AS records, sum(trips) AS trips, count(DISTINCT reporting_unit) AS reporting_units
FROM p GROUP BY CUBE (year, travel_mode, card_type, lga_id)
