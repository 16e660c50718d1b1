WITH survey AS (
  SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trips_by_mode, mode_share, distance_by_mode, trip_avg_distance, trip_avg_time
  FROM area_mode_survey
),
w AS (SELECT year, lga_name,
             max(trip_avg_time) FILTER (WHERE travel_mode = 'public transport') AS pt_avg_mins,
             max(trip_avg_time) FILTER (WHERE travel_mode = 'vehicle driver') AS car_avg_mins,
             max(trip_avg_distance) FILTER (WHERE travel_mode = 'public transport') AS pt_avg_km,
             max(trip_avg_distance) FILTER (WHERE travel_mode = 'vehicle driver') AS car_avg_km
      FROM survey WHERE travel_mode IN ('public transport', 'vehicle driver') GROUP BY 1, 2)
SELECT year, lga_name, pt_avg_mins, car_avg_mins, pt_avg_km, car_avg_km,
       (CASE WHEN (100) = 0 THEN NULL ELSE sign((CAST((pt_avg_mins) * 100 AS BIGINT) - CAST((car_avg_mins) * 100 AS BIGINT))::HUGEINT) * sign((100)::HUGEINT) * ((2 * abs((CAST((pt_avg_mins) * 100 AS BIGINT) - CAST((car_avg_mins) * 100 AS BIGINT))::HUGEINT) * 10 + abs((100)::HUGEINT)) // (2 * abs((100)::HUGEINT)))::DOUBLE / 10 END) AS time_penalty_mins
FROM w
