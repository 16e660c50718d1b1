WITH q AS (
  SELECT year, coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode, coalesce(['Overall', 'Timeliness', 'Safety & Security', 'Ticketing', 'Convenience', 'Accessibility', 'Comfort', 'Cleanliness', 'Information', 'Customer Service'][list_position(['overall', 'timeliness', 'safety & security', 'ticketing', 'convenience', 'accessibility', 'comfort', 'cleanliness', 'information', 'customer service'], lower(trim(service_driver, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(service_driver, ' ' || chr(9) || chr(10) || chr(13)))) AS service_driver,
         trim(service_attribute, ' ' || chr(9) || chr(10) || chr(13)) AS service_attribute, trim(metric, ' ' || chr(9) || chr(10) || chr(13)) AS metric, score
  FROM satisfaction_scores WHERE score IS NOT NULL
),
-- Two vehicles in a row share the character between them, so words are replaced twice.
w AS (
  SELECT year, metric, travel_mode, score,
         regexp_replace(regexp_replace(lower(service_attribute), '(^|[^\p{L}\p{N}])(light rail|bus|train|ferry|metro)([^\p{L}\p{N}]|$)', '\1vehicle\3', 'g'), '(^|[^\p{L}\p{N}])(light rail|bus|train|ferry|metro)([^\p{L}\p{N}]|$)', '\1vehicle\3', 'g') AS question
  FROM q
),
g AS (SELECT year, metric, question, travel_mode, avg(score) AS score FROM w GROUP BY 1, 2, 3, 4)
SELECT *, count(*) OVER (PARTITION BY year, metric, question) AS modes, max(score) OVER (PARTITION BY year, metric, question) AS best_score
FROM g QUALIFY modes >= 2
