WITH areas AS (
  SELECT record_id, year, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name,
         CAST(round(CAST(cbd_distance AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS cbd_distance, CAST(round(CAST(usage_share AS DECIMAL(18,6)), 2) AS DECIMAL(18,2)) AS usage_share
  FROM area_profile
)
SELECT year, CAST(10 * floor(cbd_distance / 10) AS INT) AS ring_km, count(*) AS areas,
       avg(usage_share)::DOUBLE AS mean_usage, count(*) FILTER (WHERE usage_share >= 0.25) AS highly_used
FROM areas GROUP BY 1, 2
