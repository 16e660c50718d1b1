WITH q AS (
  SELECT year, coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode, coalesce(['Overall', 'Timeliness', 'Safety & Security', 'Ticketing', 'Convenience', 'Accessibility', 'Comfort', 'Cleanliness', 'Information', 'Customer Service'][list_position(['overall', 'timeliness', 'safety & security', 'ticketing', 'convenience', 'accessibility', 'comfort', 'cleanliness', 'information', 'customer service'], lower(trim(service_driver, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(service_driver, ' ' || chr(9) || chr(10) || chr(13)))) AS service_driver,
         trim(service_attribute, ' ' || chr(9) || chr(10) || chr(13)) AS service_attribute, trim(metric, ' ' || chr(9) || chr(10) || chr(13)) AS metric, score
  FROM satisfaction_scores WHERE score IS NOT NULL
),
c AS (SELECT year, travel_mode, service_driver, avg(score::DECIMAL(28,16)) AS mean FROM q WHERE service_driver IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT service_driver, avg(score) AS performance FROM q WHERE service_driver <> 'Overall' GROUP BY 1),
j AS (SELECT c.service_driver, c.mean AS own, o.mean AS overall FROM c JOIN c AS o ON o.year = c.year AND o.travel_mode = c.travel_mode AND o.service_driver = 'Overall')
SELECT service_driver, performance, count(own) AS cells,
       CASE WHEN count(own) >= 3 AND round(max(own) - min(own), 12) > 0 AND round(max(overall) - min(overall), 12) > 0 THEN corr(own, overall) END AS importance
FROM p LEFT JOIN j USING (service_driver) GROUP BY 1, 2
