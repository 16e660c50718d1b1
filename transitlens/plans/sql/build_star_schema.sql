WITH t AS (
  SELECT DISTINCT record_id, year, nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(trim(month, ' ' || chr(9) || chr(10) || chr(13)))), 0) AS month_num,
         coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro', 'Unallocated'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro', 'unallocated'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode,
         coalesce(['Adult', 'CTP', 'Senior/ Pensioner', 'Concession', 'School student', 'Child/Youth', 'Employee', 'Other'][list_position(['adult', 'ctp', 'senior/ pensioner', 'concession', 'school student', 'child/youth', 'employee', 'other'], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13)))) AS card_type,
         trips, reporting_unit, loaded_at
  FROM trip_counts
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
months AS (SELECT DISTINCT year, month_num FROM (SELECT year, month_num FROM t UNION ALL SELECT year, month_num FROM h) AS x WHERE year IS NOT NULL AND month_num IS NOT NULL)
SELECT 'dim_month' AS table_name, count(*) + 1 AS rows, 0 AS unmatched FROM months
UNION ALL SELECT 'dim_mode', count(DISTINCT travel_mode) + 1, 0 FROM (SELECT travel_mode FROM t UNION ALL SELECT travel_mode FROM h) AS x
UNION ALL SELECT 'dim_card', count(DISTINCT card_type) + 1, 0 FROM t
UNION ALL SELECT 'dim_area', count(DISTINCT lga_id) + 1, 0 FROM area_mode_survey
UNION ALL SELECT 'fact_ridership', count(*), 0 FROM (SELECT DISTINCT CASE WHEN month_num IS NOT NULL THEN year END, CASE WHEN year IS NOT NULL THEN month_num END, travel_mode, card_type FROM t) AS x
UNION ALL SELECT 'fact_hourly', count(*), 0 FROM (SELECT DISTINCT CASE WHEN month_num IS NOT NULL THEN year END, CASE WHEN year IS NOT NULL THEN month_num END, travel_mode, hour FROM h) AS x
UNION ALL SELECT 'fact_area_survey', count(*), 0 FROM area_mode_survey
