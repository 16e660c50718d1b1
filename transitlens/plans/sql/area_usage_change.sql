WITH areas AS (
  SELECT record_id, year, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name,
         CAST(round(CAST(cbd_distance AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS cbd_distance, CAST(round(CAST(usage_share AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS usage_share
  FROM area_profile
),
g AS (SELECT lga_name,
             count(*) FILTER (WHERE year = 2016) AS nb, count(*) FILTER (WHERE year = 2021) AS na,
             avg(usage_share) FILTER (WHERE year = 2016) AS ub, avg(usage_share) FILTER (WHERE year = 2021) AS ua
      FROM areas GROUP BY 1)
SELECT lga_name, ub::DOUBLE AS usage_before, ua::DOUBLE AS usage_after, (ua - ub)::DOUBLE AS usage_change,
       CASE WHEN ub >= 0.25 THEN 'Highly used' WHEN ub >= 0.15 THEN 'Moderately used' WHEN ub >= 0.10 THEN 'Lightly used' ELSE 'personal-vehicle-dependent' END AS band_before, CASE WHEN ua >= 0.25 THEN 'Highly used' WHEN ua >= 0.15 THEN 'Moderately used' WHEN ua >= 0.10 THEN 'Lightly used' ELSE 'personal-vehicle-dependent' END AS band_after
FROM g WHERE nb > 0 AND na > 0
