WITH p AS (
  SELECT record_id, year, trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, round(cbd_distance, 2)::DECIMAL(6,2) AS cbd_distance, round(usage_share, 2)::DECIMAL(6,2) AS usage_share FROM area_profile
),
j AS (
  SELECT p.record_id, count(o.usage_share) AS peers, avg(o.usage_share) AS peer_usage
  FROM p LEFT JOIN p AS o ON o.year = p.year AND o.lga_name <> p.lga_name AND abs(o.cbd_distance - p.cbd_distance) <= 5 GROUP BY 1
)
SELECT record_id, year, lga_name, cbd_distance, usage_share, peers, peer_usage, usage_share::DOUBLE / nullif(peer_usage, 0) AS usage_ratio
FROM p JOIN j USING (record_id)
