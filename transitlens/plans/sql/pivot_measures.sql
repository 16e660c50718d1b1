WITH survey AS (
  SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trips_by_mode, mode_share, distance_by_mode, trip_avg_distance, trip_avg_time
  FROM area_mode_survey
)
SELECT year, lga_name, max(mode_share) FILTER (WHERE travel_mode = 'public transport') AS pt_share,
       max(mode_share) FILTER (WHERE travel_mode = 'vehicle driver') AS car_share
FROM survey WHERE travel_mode IN ('public transport', 'vehicle driver') GROUP BY 1, 2
