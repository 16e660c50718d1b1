WITH areas AS (
  SELECT record_id, year, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name,
         CAST(round(CAST(cbd_distance AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS cbd_distance, CAST(round(CAST(usage_share AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS usage_share
  FROM area_profile
)
SELECT record_id, year, lga_name, cbd_distance, usage_share, CASE WHEN usage_share >= 0.25 THEN 'Highly used' WHEN usage_share >= 0.15 THEN 'Moderately used' WHEN usage_share >= 0.10 THEN 'Lightly used' ELSE 'personal-vehicle-dependent' END AS usage_band FROM areas
