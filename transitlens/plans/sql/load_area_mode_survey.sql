SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
       trips_by_mode, pct_of_total_trips, mode_share, distance_by_mode, pct_of_total_distance, trip_avg_distance, trip_avg_time
FROM area_mode_survey
