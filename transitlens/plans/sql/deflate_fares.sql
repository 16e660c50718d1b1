WITH fares AS (
  SELECT row_id, year, trim(card_type, ' ' || chr(9) || chr(10) || chr(13)) AS card_type, trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)) AS travel_mode,
         trim(distance_band, ' ' || chr(9) || chr(10) || chr(13)) AS distance_band,
         CAST(round(CAST(fare_nominal AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS fare_nominal, CAST(round(CAST(cpi AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS cpi, CAST(round(CAST(fare_real AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS fare_real,
         CAST(round(CAST(weekday_cap AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS weekday_cap, CAST(round(CAST(weekly_cap AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS weekly_cap,
         CAST(round(CAST(fare_nominal AS DECIMAL(18,6)) * 100) AS BIGINT) AS fare_c,
         CAST(round(CAST(cpi AS DECIMAL(18,6)) * 100) AS BIGINT) AS cpi_c,
         CAST(round(CAST(weekday_cap AS DECIMAL(18,6)) * 100) AS BIGINT) AS day_c,
         CAST(round(CAST(weekly_cap AS DECIMAL(18,6)) * 100) AS BIGINT) AS week_c
  FROM fare_schedule
),
b AS (SELECT max(cpi_c) AS base_c FROM fares WHERE year = 2021)
SELECT row_id, year, card_type, travel_mode, distance_band, fare_nominal, cpi,
       CASE WHEN cpi_c > 0 THEN CAST(((2 * fare_c * base_c + cpi_c) // (2 * cpi_c)) AS DECIMAL(20,0)) / 100 END AS fare_real_calc
FROM fares, b
