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
c AS (SELECT reporting_unit, travel_mode, m, sum(coalesce(trips, 0)) AS trips FROM s GROUP BY 1, 2, 3),
l AS (SELECT travel_mode, m, avg(trips) AS level FROM c GROUP BY 1, 2),
u AS (
  SELECT reporting_unit, travel_mode, min(m) AS low, coalesce(sum(trips) / nullif(sum(level), 0), 0) AS size
  FROM c JOIN l USING (travel_mode, m) GROUP BY 1, 2
),
e AS (SELECT reporting_unit, travel_mode, size, unnest(range(low, (SELECT max(m) FROM s) + 1)) AS m FROM u),
x AS (
  SELECT e.*, c.trips, level * size AS estimate
  FROM e LEFT JOIN c USING (reporting_unit, travel_mode, m) LEFT JOIN l USING (travel_mode, m)
),
g AS (
  SELECT m, travel_mode, count(trips) AS reporting_units, count(*) - count(trips) AS missing_units,
         coalesce(sum(trips), 0) AS reported_trips,
         CASE WHEN count(trips) > 0 THEN coalesce(sum(estimate) FILTER (trips IS NULL), 0) END AS estimated_trips
  FROM x GROUP BY 1, 2
)
SELECT (m // 12)::INT AS year, (m % 12 + 1)::INT AS month_num, travel_mode, reporting_units, missing_units, reported_trips, estimated_trips,
       reported_trips + estimated_trips AS completed_trips FROM g
