WITH survey AS (
  SELECT year, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name,
         lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trip_avg_distance, trip_avg_time
  FROM area_mode_survey
),
w AS (
  SELECT lga_name, year, max(trip_avg_distance) AS pt_avg_km, max(trip_avg_time) AS pt_avg_mins
  FROM survey WHERE travel_mode = 'public transport' GROUP BY 1, 2
),
s AS (
  SELECT *, CASE WHEN CAST(pt_avg_mins * 100 AS BIGINT) <> 0 THEN
              (2 * CAST(pt_avg_km * 100 AS BIGINT) * 600 + CAST(pt_avg_mins * 100 AS BIGINT)) // (2 * CAST(pt_avg_mins * 100 AS BIGINT)) END AS tenths
  FROM w
),
f AS (
  SELECT lga_name, min(year) AS first_year, arg_min(tenths, year) AS first_tenths
  FROM s WHERE tenths IS NOT NULL GROUP BY 1
)
SELECT s.lga_name, s.year, s.pt_avg_km, s.pt_avg_mins, s.tenths / 10.0 AS speed_kmh,
       f.first_year, f.first_tenths / 10.0 AS first_speed_kmh, (s.tenths - f.first_tenths) / 10.0 AS speed_change_kmh
FROM s LEFT JOIN f ON f.lga_name = s.lga_name
