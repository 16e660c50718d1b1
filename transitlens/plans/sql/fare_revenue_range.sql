WITH t AS (
  SELECT DISTINCT record_id, year, nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(trim(month, ' ' || chr(9) || chr(10) || chr(13)))), 0) AS month_num,
         coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro', 'Unallocated'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro', 'unallocated'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode,
         coalesce(['Adult', 'CTP', 'Senior/ Pensioner', 'Concession', 'School student', 'Child/Youth', 'Employee', 'Other'][list_position(['adult', 'ctp', 'senior/ pensioner', 'concession', 'school student', 'child/youth', 'employee', 'other'], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13)))) AS card_type,
         trips, reporting_unit, loaded_at
  FROM trip_counts
),
f AS (
  SELECT year, coalesce(['Adult', 'CTP', 'Senior/ Pensioner', 'Concession', 'School student', 'Child/Youth', 'Employee'][list_position(['adult', 'ctp', 'senior/ pensioner', 'concession', 'school student', 'child/youth', 'employee'], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13)))) AS card_type, coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode, trim(distance_band, ' ' || chr(9) || chr(10) || chr(13)) AS distance_band,
         round(fare_nominal, 2)::DECIMAL(5,2) AS fare_nominal, round(weekday_cap, 2)::DECIMAL(5,2) AS weekday_cap, round(weekly_cap, 2)::DECIMAL(5,2) AS weekly_cap
  FROM fare_schedule
),
g AS (
  SELECT year, travel_mode, card_type, sum(trips) AS trips FROM t
  WHERE travel_mode IN ('Bus', 'Train', 'Ferry', 'Light Rail', 'Metro') AND year IN (SELECT year FROM f) GROUP BY 1, 2, 3
),
r AS (
  SELECT g.*, (SELECT min(fare_nominal) FROM f WHERE f.year = g.year AND f.travel_mode = g.travel_mode AND f.card_type = CASE g.card_type WHEN 'CTP' THEN 'Adult' ELSE g.card_type END) AS lowest_fare,
         (SELECT max(fare_nominal) FROM f WHERE f.year = g.year AND f.travel_mode = g.travel_mode AND f.card_type = CASE g.card_type WHEN 'CTP' THEN 'Adult' ELSE g.card_type END) AS highest_fare
  FROM g
)
SELECT *, trips * lowest_fare::DOUBLE AS revenue_low, trips * highest_fare::DOUBLE AS revenue_high FROM r
