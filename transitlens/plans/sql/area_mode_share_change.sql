WITH survey AS (
  SELECT record_id, year, lga_id, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode,
         trips_by_mode, mode_share, distance_by_mode, trip_avg_distance, trip_avg_time
  FROM area_mode_survey
),
g AS (SELECT lga_name, travel_mode,
             count(*) FILTER (WHERE year = 2023) AS rb, count(*) FILTER (WHERE year = 2024) AS ra,
             sum(CAST(mode_share * 100 AS BIGINT)) FILTER (WHERE year = 2023) AS sb,
             sum(CAST(mode_share * 100 AS BIGINT)) FILTER (WHERE year = 2024) AS sa,
             count(mode_share) FILTER (WHERE year = 2023) AS nb,
             count(mode_share) FILTER (WHERE year = 2024) AS na
      FROM survey WHERE TRUE GROUP BY lga_name, travel_mode),
c AS (SELECT *, sa * nb - sb * na AS num, sb * na AS den FROM g WHERE rb > 0 AND ra > 0)
SELECT lga_name, travel_mode, (sb::DOUBLE / nb / 100) AS share_before, (sa::DOUBLE / na / 100) AS share_after,
       CASE WHEN den <> 0 AND sa IS NOT NULL THEN (CASE WHEN (den) = 0 THEN NULL ELSE sign((num)::HUGEINT) * sign((den)::HUGEINT) * ((2 * abs((num)::HUGEINT) * 1000 + abs((den)::HUGEINT)) // (2 * abs((den)::HUGEINT)))::DOUBLE / 1000 END) END AS change_ratio,
       CASE WHEN den IS NULL OR den = 0 OR sa IS NULL THEN 'slightly increased'
            WHEN 2 * num >= den THEN 'doublely increased' WHEN num < 0 THEN 'dipping' WHEN num = 0 THEN 'no change'
            ELSE 'slightly increased' END AS direction
FROM c
