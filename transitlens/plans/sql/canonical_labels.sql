WITH l AS (
  SELECT 'travel_mode' AS column_name, travel_mode AS raw_value FROM trip_counts
  UNION ALL SELECT 'card_type', card_type FROM trip_counts
  UNION ALL SELECT 'month', month FROM trip_counts),
c AS (SELECT column_name, raw_value, count(*) AS rows FROM l GROUP BY 1, 2)
SELECT column_name, raw_value,
  CASE column_name WHEN 'travel_mode' THEN CASE lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'bus' THEN 'Bus' WHEN 'train' THEN 'Train' WHEN 'ferry' THEN 'Ferry' WHEN 'light rail' THEN 'Light Rail' WHEN 'metro' THEN 'Metro' WHEN 'unallocated' THEN 'Unallocated' ELSE lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) END WHEN 'card_type' THEN CASE lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'adult' THEN 'Adult' WHEN 'ctp' THEN 'CTP' WHEN 'senior/ pensioner' THEN 'Senior/ Pensioner' WHEN 'concession' THEN 'Concession' WHEN 'school student' THEN 'School student' WHEN 'child/youth' THEN 'Child/Youth' WHEN 'employee' THEN 'Employee' WHEN 'other' THEN 'Other' ELSE lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) END ELSE CASE lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'january' THEN 'January' WHEN 'february' THEN 'February' WHEN 'march' THEN 'March' WHEN 'april' THEN 'April' WHEN 'may' THEN 'May' WHEN 'june' THEN 'June' WHEN 'july' THEN 'July' WHEN 'august' THEN 'August' WHEN 'september' THEN 'September' WHEN 'october' THEN 'October' WHEN 'november' THEN 'November' WHEN 'december' THEN 'December' ELSE lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) END END AS canonical,
  coalesce(CASE column_name WHEN 'travel_mode' THEN lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) IN ('bus', 'train', 'ferry', 'light rail', 'metro', 'unallocated')
                            WHEN 'card_type' THEN lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) IN ('adult', 'ctp', 'senior/ pensioner', 'concession', 'school student', 'child/youth', 'employee', 'other')
                            ELSE lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(13))) IN ('january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december') END, FALSE) AS known,
  rows
FROM c
