WITH fares AS (
  SELECT row_id, year, CASE lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'adult' THEN 'Adult' WHEN 'ctp' THEN 'CTP' WHEN 'senior/ pensioner' THEN 'Senior/ Pensioner' WHEN 'concession' THEN 'Concession' WHEN 'school student' THEN 'School student' WHEN 'child/youth' THEN 'Child/Youth' WHEN 'employee' THEN 'Employee' ELSE lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))) END AS card_type, CASE lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'bus' THEN 'Bus' WHEN 'train' THEN 'Train' WHEN 'ferry' THEN 'Ferry' WHEN 'light rail' THEN 'Light Rail' WHEN 'metro' THEN 'Metro' ELSE lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) END AS travel_mode,
         trim(distance_band, ' ' || chr(9) || chr(10) || chr(13)) AS distance_band,
         CAST(round(CAST(fare_nominal AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS fare_nominal, CAST(round(CAST(cpi AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS cpi, CAST(round(CAST(fare_real AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS fare_real,
         CAST(round(CAST(weekday_cap AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS weekday_cap, CAST(round(CAST(weekly_cap AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS weekly_cap,
         CAST(round(CAST(fare_nominal AS DECIMAL(18,6)) * 100) AS BIGINT) AS fare_c,
         CAST(round(CAST(cpi AS DECIMAL(18,6)) * 100) AS BIGINT) AS cpi_c,
         CAST(round(CAST(weekday_cap AS DECIMAL(18,6)) * 100) AS BIGINT) AS day_c,
         CAST(round(CAST(weekly_cap AS DECIMAL(18,6)) * 100) AS BIGINT) AS week_c
  FROM fare_schedule
),
t AS (SELECT year, card_type, avg(fare_nominal)::DOUBLE AS mean_fare FROM fares GROUP BY 1, 2),
base AS (SELECT card_type, mean_fare AS base_fare FROM t WHERE year = 2021)
SELECT t.year, t.card_type, mean_fare, base_fare, mean_fare - base_fare AS gap FROM t JOIN base ON t.card_type = base.card_type
