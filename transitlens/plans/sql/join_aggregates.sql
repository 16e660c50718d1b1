WITH survey AS (
  SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trips_by_mode, mode_share, distance_by_mode, trip_avg_distance, trip_avg_time
  FROM area_mode_survey
), areas AS (
  SELECT record_id, year, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name,
         CAST(round(CAST(cbd_distance AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS cbd_distance, CAST(round(CAST(usage_share AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS usage_share
  FROM area_profile
),
l AS (SELECT lga_name, sum(trips_by_mode)::BIGINT AS survey_trips FROM survey WHERE year = 2024 GROUP BY 1),
r AS (SELECT lga_name, max(usage_share) AS usage_share FROM areas WHERE year = 2021 GROUP BY 1)
SELECT l.lga_name, survey_trips, usage_share FROM l JOIN r ON l.lga_name = r.lga_name
