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
span AS (SELECT reporting_unit, travel_mode, min(m) AS low, (SELECT max(m) FROM s) AS high FROM s GROUP BY ALL),
-- Every expected month, with those reported left out; neighbours among the rest share m minus their number.
absent AS (
  SELECT reporting_unit, travel_mode, m, m - row_number() OVER (PARTITION BY reporting_unit, travel_mode ORDER BY m) AS island, high
  FROM (SELECT *, unnest(range(low, high + 1)) AS m FROM span) AS e
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.reporting_unit = e.reporting_unit AND s.travel_mode = e.travel_mode AND s.m = e.m)
)
SELECT reporting_unit, travel_mode, make_date((min(m) // 12)::INT, (min(m) % 12 + 1)::INT, 1) AS gap_from,
       make_date((max(m) // 12)::INT, (max(m) % 12 + 1)::INT, 1) AS gap_to, count(*)::INT AS months_missing, max(m) = high AS still_silent
FROM absent GROUP BY reporting_unit, travel_mode, island, high
