WITH t AS (
  SELECT DISTINCT record_id, year, nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(trim(month, ' ' || chr(9) || chr(10) || chr(13)))), 0) AS month_num,
         coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro', 'Unallocated'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro', 'unallocated'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode,
         coalesce(['Adult', 'CTP', 'Senior/ Pensioner', 'Concession', 'School student', 'Child/Youth', 'Employee', 'Other'][list_position(['adult', 'ctp', 'senior/ pensioner', 'concession', 'school student', 'child/youth', 'employee', 'other'], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13)))) AS card_type,
         trips, reporting_unit, loaded_at
  FROM trip_counts
),
s AS (
  SELECT *, year * 12 + month_num - 1 AS m FROM t
  WHERE year IS NOT NULL AND month_num IS NOT NULL AND travel_mode IN ('Bus', 'Train', 'Ferry', 'Light Rail', 'Metro')
),
h AS (
  SELECT year, nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(trim(month, ' ' || chr(9) || chr(10) || chr(13)))), 0) AS month_num, coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro'], lower(trim(mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode, station_code,
         split_part(travel_time, ':', 1)::INT AS hour,
         regexp_extract(trim(trips, ' ' || chr(9) || chr(10) || chr(13)), '^([0-9]+)', 1)::BIGINT AS passengers
  FROM hourly_counts
  WHERE lower(trim(mode, ' ' || chr(9) || chr(10) || chr(13))) IN ('bus', 'train', 'ferry', 'light rail', 'metro')
    AND regexp_full_match(trim(trips, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]+(\.0+)?')
    AND regexp_full_match(travel_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
a AS (SELECT year, month_num, travel_mode, sum(trips) AS trips, true AS here FROM s GROUP BY 1, 2, 3),
b AS (SELECT year, month_num, travel_mode, sum(passengers)::BIGINT AS passengers, true AS there FROM h WHERE month_num IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month_num, travel_mode, trips, passengers, passengers / nullif(trips, 0) AS ratio,
       CASE WHEN here AND there THEN 'both' WHEN here THEN 'ridership only' ELSE 'hourly only' END AS found_in
FROM a FULL JOIN b USING (year, month_num, travel_mode)
