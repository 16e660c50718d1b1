WITH scores AS (
  SELECT year,
         CASE lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'bus' THEN 'Bus' WHEN 'train' THEN 'Train' WHEN 'ferry' THEN 'Ferry' WHEN 'light rail' THEN 'Light Rail' WHEN 'metro' THEN 'Metro' ELSE lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) END AS travel_mode,
         lower(trim(service_driver, ' ' || chr(9) || chr(10) || chr(13))) AS driver,
         score
  FROM satisfaction_scores
),
survey AS (
  SELECT year, travel_mode, count(*) AS questions, round(avg(score), 2) AS avg_score,
         CASE WHEN avg(score) >= 0.90 THEN 'STRONG' WHEN avg(score) >= 0.75 THEN 'ACCEPTABLE' WHEN avg(score) >= 0.60 THEN 'WEAK' ELSE 'CRITICAL GAP' END AS performance
  FROM scores WHERE driver = 'overall' GROUP BY 1, 2
),
trips AS (
  SELECT year,
         CASE lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'bus' THEN 'Bus' WHEN 'train' THEN 'Train' WHEN 'ferry' THEN 'Ferry' WHEN 'light rail' THEN 'Light Rail' WHEN 'metro' THEN 'Metro' ELSE lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) END AS travel_mode,
         trips
  FROM (SELECT DISTINCT * FROM trip_counts) AS d
),
g AS (SELECT travel_mode, year, sum(trips) AS trips FROM trips
      WHERE year IS NOT NULL AND travel_mode IN ('Bus','Train','Ferry','Light Rail','Metro') GROUP BY 1, 2),
use AS (
  SELECT g.travel_mode, g.year, g.trips, p.trips AS prev_trips,
         (CASE WHEN (p.trips) = 0 THEN NULL ELSE sign((g.trips - p.trips)::HUGEINT) * sign((p.trips)::HUGEINT) * ((2 * abs((g.trips - p.trips)::HUGEINT) * 10000 + abs((p.trips)::HUGEINT)) // (2 * abs((p.trips)::HUGEINT)))::DOUBLE / 10000 END) AS change_ratio
  FROM g LEFT JOIN g AS p ON p.travel_mode = g.travel_mode AND p.year = g.year - 1
)
SELECT s.year, s.travel_mode, s.questions, s.avg_score, s.performance, u.trips, u.prev_trips, u.change_ratio AS trips_change_ratio
FROM survey s LEFT JOIN use u ON u.year = s.year AND u.travel_mode = s.travel_mode
