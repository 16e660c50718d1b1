WITH survey AS (
  SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trips_by_mode, mode_share, distance_by_mode, trip_avg_distance, trip_avg_time
  FROM area_mode_survey
),
w AS (SELECT year, lga_name, max(trip_avg_time) FILTER (WHERE travel_mode = 'walk only') AS walk_mins,
             max(trip_avg_time) FILTER (WHERE travel_mode = 'bicycle') AS bike_mins
      FROM survey WHERE travel_mode IN ('walk only', 'bicycle') GROUP BY 1, 2)
SELECT year, lga_name, walk_mins, bike_mins, walk_mins - bike_mins AS mins_gap FROM w
