WITH survey AS (
  SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trips_by_mode, mode_share, distance_by_mode, trip_avg_distance, trip_avg_time
  FROM area_mode_survey
),
w AS (SELECT lga_name,
             max(trip_avg_distance) FILTER (WHERE travel_mode = 'public transport') AS pt_avg_km,
             max(trip_avg_time) FILTER (WHERE travel_mode = 'public transport') AS pt_avg_mins,
             max(mode_share) FILTER (WHERE travel_mode = 'public transport') AS pt_mode_share,
             max(trip_avg_distance) FILTER (WHERE travel_mode = 'vehicle driver') AS car_avg_km,
             max(trip_avg_time) FILTER (WHERE travel_mode = 'vehicle driver') AS car_avg_mins,
             max(mode_share) FILTER (WHERE travel_mode = 'vehicle driver') AS car_mode_share,
             max(distance_by_mode) FILTER (WHERE travel_mode = 'vehicle driver') AS car_total_km
      FROM survey WHERE year = 2024 AND travel_mode IN ('public transport', 'vehicle driver') GROUP BY 1)
SELECT lga_name, pt_avg_km, pt_avg_mins, pt_mode_share, CASE WHEN pt_avg_mins IS NULL OR pt_avg_mins = 0 THEN NULL ELSE (CASE WHEN (CAST(pt_avg_mins * 100 AS BIGINT)) = 0 THEN NULL ELSE ((2 * (CAST(pt_avg_km * 100 AS BIGINT) * 60)::HUGEINT * 10 + (CAST(pt_avg_mins * 100 AS BIGINT))::HUGEINT) // (2 * (CAST(pt_avg_mins * 100 AS BIGINT))::HUGEINT))::DOUBLE / 10 END) END AS pt_speed_kmh,
       car_avg_km, car_avg_mins, car_mode_share, CASE WHEN car_avg_mins IS NULL OR car_avg_mins = 0 THEN NULL ELSE (CASE WHEN (CAST(car_avg_mins * 100 AS BIGINT)) = 0 THEN NULL ELSE ((2 * (CAST(car_avg_km * 100 AS BIGINT) * 60)::HUGEINT * 10 + (CAST(car_avg_mins * 100 AS BIGINT))::HUGEINT) // (2 * (CAST(car_avg_mins * 100 AS BIGINT))::HUGEINT))::DOUBLE / 10 END) END AS car_speed_kmh, car_total_km,
       (CASE WHEN (100) = 0 THEN NULL ELSE sign((CAST((pt_avg_mins) * 100 AS BIGINT) - CAST((car_avg_mins) * 100 AS BIGINT))::HUGEINT) * sign((100)::HUGEINT) * ((2 * abs((CAST((pt_avg_mins) * 100 AS BIGINT) - CAST((car_avg_mins) * 100 AS BIGINT))::HUGEINT) * 10 + abs((100)::HUGEINT)) // (2 * abs((100)::HUGEINT)))::DOUBLE / 10 END) AS time_penalty_mins,
       (CASE WHEN (100) = 0 THEN NULL ELSE sign((CAST((pt_avg_km) * 100 AS BIGINT) - CAST((car_avg_km) * 100 AS BIGINT))::HUGEINT) * sign((100)::HUGEINT) * ((2 * abs((CAST((pt_avg_km) * 100 AS BIGINT) - CAST((car_avg_km) * 100 AS BIGINT))::HUGEINT) * 10 + abs((100)::HUGEINT)) // (2 * abs((100)::HUGEINT)))::DOUBLE / 10 END) AS dist_diff_km,
       CASE WHEN pt_avg_mins - car_avg_mins < 0 THEN 'pt faster'
            WHEN pt_avg_mins - car_avg_mins >= 10 AND pt_mode_share > 10 THEN 'pt later 10 mins - still choose pt'
            WHEN pt_avg_mins - car_avg_mins > 15 AND pt_mode_share < 8 THEN 'car prefer'
            WHEN pt_avg_mins - car_avg_mins > 10 THEN 'noticeable gap - pt not preferred'
            ELSE 'unnotice' END AS verdict
FROM w
