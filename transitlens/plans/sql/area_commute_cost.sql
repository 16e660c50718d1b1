WITH v AS (SELECT * REPLACE (trim(lga_name, ' ' || chr(9) || chr(10) || chr(13)) AS lga_name, lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) AS travel_mode) FROM area_mode_survey),
f AS (
  SELECT year, coalesce(['Adult', 'CTP', 'Senior/ Pensioner', 'Concession', 'School student', 'Child/Youth', 'Employee'][list_position(['adult', 'ctp', 'senior/ pensioner', 'concession', 'school student', 'child/youth', 'employee'], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13)))) AS card_type, coalesce(['Bus', 'Train', 'Ferry', 'Light Rail', 'Metro'][list_position(['bus', 'train', 'ferry', 'light rail', 'metro'], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))))], lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13)))) AS travel_mode, trim(distance_band, ' ' || chr(9) || chr(10) || chr(13)) AS distance_band,
         round(fare_nominal, 2)::DECIMAL(5,2) AS fare_nominal, round(weekday_cap, 2)::DECIMAL(5,2) AS weekday_cap, round(weekly_cap, 2)::DECIMAL(5,2) AS weekly_cap
  FROM fare_schedule
),
b AS (
  SELECT *, try_cast(regexp_extract(distance_band, '^([0-9.]+)', 1) AS DECIMAL(8,2)) AS low,
         try_cast(regexp_extract(distance_band, '-([0-9.]+)km$', 1) AS DECIMAL(8,2)) AS high
  FROM f WHERE card_type = 'Adult'
),
c AS (
  SELECT record_id, b.travel_mode AS fare_mode, v.year, lga_id, lga_name, trip_avg_distance AS km, min(distance_band) AS distance_band, min(fare_nominal) AS fare,
         max(weekday_cap) AS day_cap, max(weekly_cap) AS week_cap
  FROM v JOIN b ON v.year = b.year AND trip_avg_distance >= low AND (high IS NULL OR trip_avg_distance < high)
  WHERE v.travel_mode IN ('public transport', 'public transport*', 'public transport**') GROUP BY ALL
)
SELECT record_id, fare_mode, year, lga_id, lga_name, distance_band, fare, least(5 * least(2 * fare, day_cap), week_cap) AS weekly_cost,
       least(5 * least(2 * fare, day_cap), week_cap)::DOUBLE / nullif(10 * km::DOUBLE, 0) AS cost_per_km FROM c
