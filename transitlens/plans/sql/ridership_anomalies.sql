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
c AS (SELECT reporting_unit, travel_mode, year, month_num, sum(trips) AS trips FROM s GROUP BY 1, 2, 3, 4 HAVING sum(trips) > 0),
x AS (SELECT *, median(trips) OVER (PARTITION BY travel_mode, year, month_num) AS typical FROM c),
y AS (SELECT *, ln(trips / typical) AS x FROM x),
z AS (SELECT *, median(x) OVER (PARTITION BY reporting_unit, travel_mode) AS c, count(*) OVER (PARTITION BY reporting_unit, travel_mode) AS n FROM y),
d AS (SELECT *, median(abs(x - c)) OVER (PARTITION BY reporting_unit, travel_mode) AS d FROM z)
SELECT reporting_unit, travel_mode, year, month_num, trips, typical * exp(c) AS expected_trips, 0.6745 * (x - c) / d AS score
FROM d WHERE n >= 12 AND d > 0 AND abs(0.6745 * (x - c) / d) > 3.5
