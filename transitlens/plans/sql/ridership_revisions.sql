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
p AS (
  SELECT *, coalesce(trips, 0) AS n,
         loaded_at >= (make_date(year, month_num, 1) + INTERVAL 1 MONTH + INTERVAL 45 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS late
  FROM s
),
g AS (
  SELECT year, month_num, travel_mode, sum(CASE WHEN late THEN 0 ELSE n END) AS first_trips, sum(n) AS final_trips,
         count(*) FILTER (late) AS late_records, max(loaded_at) AS last_loaded_at
  FROM p GROUP BY 1, 2, 3
)
SELECT year, month_num, travel_mode, first_trips, final_trips, late_records, final_trips - first_trips AS revision,
       (final_trips - first_trips) / nullif(first_trips, 0) AS revision_ratio, last_loaded_at FROM g
