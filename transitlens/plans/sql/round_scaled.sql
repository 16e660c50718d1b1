WITH survey AS (
  SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trips_by_mode, mode_share, distance_by_mode, trip_avg_distance, trip_avg_time
  FROM area_mode_survey
)
SELECT record_id, (CASE WHEN (CAST(trip_avg_distance * 100 AS BIGINT)) = 0 THEN NULL ELSE ((2 * (CAST(trip_avg_time * 100 AS BIGINT))::HUGEINT * 100 + (CAST(trip_avg_distance * 100 AS BIGINT))::HUGEINT) // (2 * (CAST(trip_avg_distance * 100 AS BIGINT))::HUGEINT))::DOUBLE / 100 END) AS mins_per_km,
       CAST(round(trip_avg_distance * 1000, 0) AS BIGINT) AS metres FROM survey
