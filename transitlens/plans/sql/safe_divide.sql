WITH survey AS (
  SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trips_by_mode, mode_share, distance_by_mode, trip_avg_distance, trip_avg_time
  FROM area_mode_survey
)
SELECT record_id, CASE WHEN distance_by_mode <> 0 THEN trips_by_mode::DOUBLE / distance_by_mode END AS trips_per_km FROM survey
