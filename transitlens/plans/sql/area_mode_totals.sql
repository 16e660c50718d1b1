WITH survey AS (
  SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trips_by_mode, mode_share, distance_by_mode, trip_avg_distance, trip_avg_time
  FROM area_mode_survey
)
SELECT year, travel_mode, count(DISTINCT lga_name) AS areas, sum(trips_by_mode)::BIGINT AS trips,
       sum(distance_by_mode)::BIGINT AS distance,
       (CASE WHEN (sum(trips_by_mode) FILTER (WHERE trips_by_mode IS NOT NULL AND distance_by_mode IS NOT NULL)) = 0 THEN NULL ELSE ((2 * (sum(distance_by_mode) FILTER (WHERE trips_by_mode IS NOT NULL AND distance_by_mode IS NOT NULL))::HUGEINT * 100 + (sum(trips_by_mode) FILTER (WHERE trips_by_mode IS NOT NULL AND distance_by_mode IS NOT NULL))::HUGEINT) // (2 * (sum(trips_by_mode) FILTER (WHERE trips_by_mode IS NOT NULL AND distance_by_mode IS NOT NULL))::HUGEINT))::DOUBLE / 100 END) AS km_per_trip
FROM survey GROUP BY 1, 2
