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
g AS (SELECT travel_mode, m, year, month_num, sum(coalesce(trips, 0)) AS trips FROM s GROUP BY ALL),
r AS (
  SELECT g.travel_mode, g.m, g.year, g.month_num, g.trips,
         (SELECT CASE WHEN count(*) = 13 THEN sum(o.trips * CASE WHEN abs(o.m - g.m) = 6 THEN 0.5::DOUBLE ELSE 1 END) / 12 END
          FROM g AS o WHERE o.travel_mode = g.travel_mode AND o.m BETWEEN g.m - 6 AND g.m + 6) AS trend
  FROM g
),
w AS (SELECT travel_mode, month_num, avg(trips / trend) FILTER (trend > 0) AS swing FROM r GROUP BY 1, 2),
y AS (SELECT travel_mode, avg(swing) AS mean FROM w GROUP BY 1 HAVING count(swing) = 12)
SELECT travel_mode, year, month_num, trips, trend, swing / nullif(mean, 0) AS seasonal_factor, trips / nullif(swing / nullif(mean, 0), 0) AS adjusted_trips
FROM r JOIN w USING (travel_mode, month_num) LEFT JOIN y USING (travel_mode)
