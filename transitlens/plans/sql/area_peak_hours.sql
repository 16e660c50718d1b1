WITH h AS (
  SELECT year, nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(trim(month, ' ' || chr(9) || chr(10) || chr(13)))), 0) AS month_num, coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro'], lower(trim(mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode, station_code,
         split_part(travel_time, ':', 1)::INT AS hour,
         regexp_extract(trim(trips, ' ' || chr(9) || chr(10) || chr(13)), '^([0-9]+)', 1)::BIGINT AS passengers
  FROM hourly_counts
  WHERE lower(trim(mode, ' ' || chr(9) || chr(10) || chr(13))) IN ('bus', 'train', 'ferry', 'light rail', 'metro')
    AND regexp_full_match(trim(trips, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]+(\.0+)?')
    AND regexp_full_match(travel_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
a AS (
  SELECT site_code, lga_id FROM site_register AS r
  WHERE entry_id = (SELECT max(entry_id) FROM site_register AS o WHERE o.site_code = r.site_code)
),
v AS (SELECT * REPLACE (trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode) FROM area_mode_survey),
p AS (SELECT lga_id, station_code, hour, passengers FROM h LEFT JOIN a ON station_code = site_code),
d AS (SELECT lga_id, hour, sum(passengers) AS n FROM p GROUP BY 1, 2),
b AS (SELECT lga_id, hour, n FROM d QUALIFY row_number() OVER (PARTITION BY lga_id ORDER BY n DESC, hour) = 1),
g AS (SELECT lga_id, count(DISTINCT station_code) AS stations, sum(passengers)::BIGINT AS passengers FROM p GROUP BY 1),
c AS (
  SELECT lga_id, avg(cbd_distance) AS cbd_distance
  FROM (SELECT DISTINCT lga_id, lga_name FROM v) AS names JOIN area_profile AS o ON names.lga_name = trim(o.lga_name, ' ' || chr(9) || chr(10) || chr(13)) GROUP BY 1
)
SELECT g.lga_id, (SELECT min(lga_name) FROM v WHERE v.lga_id = g.lga_id) AS lga_name, stations, passengers, hour AS peak_hour,
       n::DOUBLE / nullif(passengers, 0) AS peak_share, cbd_distance
FROM g JOIN b ON g.lga_id IS NOT DISTINCT FROM b.lga_id LEFT JOIN c ON c.lga_id = g.lga_id
