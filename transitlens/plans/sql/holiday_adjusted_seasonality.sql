WITH trips AS (
  SELECT record_id, year,
         CASE lower(trim(month, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'january' THEN 'January' WHEN 'february' THEN 'February' WHEN 'march' THEN 'March' WHEN 'april' THEN 'April' WHEN 'may' THEN 'May' WHEN 'june' THEN 'June' WHEN 'july' THEN 'July' WHEN 'august' THEN 'August' WHEN 'september' THEN 'September' WHEN 'october' THEN 'October' WHEN 'november' THEN 'November' WHEN 'december' THEN 'December' ELSE lower(trim(month, ' ' || chr(9) || chr(10) || chr(13))) END AS month,
         CASE lower(trim(month, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS month_num,
         CASE lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'bus' THEN 'Bus' WHEN 'train' THEN 'Train' WHEN 'ferry' THEN 'Ferry' WHEN 'light rail' THEN 'Light Rail' WHEN 'metro' THEN 'Metro' WHEN 'unallocated' THEN 'Unallocated' ELSE lower(trim(travel_mode, ' ' || chr(9) || chr(10) || chr(13))) END AS travel_mode,
         CASE lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'adult' THEN 'Adult' WHEN 'ctp' THEN 'CTP' WHEN 'senior/ pensioner' THEN 'Senior/ Pensioner' WHEN 'concession' THEN 'Concession' WHEN 'school student' THEN 'School student' WHEN 'child/youth' THEN 'Child/Youth' WHEN 'employee' THEN 'Employee' WHEN 'other' THEN 'Other' ELSE lower(trim(card_type, ' ' || chr(9) || chr(10) || chr(13))) END AS card_type,
         trips, reporting_unit, loaded_at
  FROM (SELECT DISTINCT * FROM trip_counts) AS d
), hols AS (
  SELECT day_text,
         CASE WHEN regexp_full_match(trim(day_text, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(trim(day_text, ' ' || chr(9) || chr(10) || chr(13)), '%d/%m/%Y')::DATE END AS holiday_date,
         nullif(trim(holiday_name, ' ' || chr(9) || chr(10) || chr(13)), '') AS holiday_name
  FROM holiday_calendar
),
m AS (SELECT year, month, month_num, sum(trips) AS monthly_trips FROM trips
      WHERE year BETWEEN 2019 AND 2023 AND travel_mode IN ('Bus','Train','Ferry','Light Rail','Metro') AND month_num IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT month, month_num, round(avg(monthly_trips) / 1000000, 2) AS avg_trips_millions FROM m GROUP BY 1, 2),
h AS (SELECT month(holiday_date) AS month_num, count(*) AS holidays FROM hols
      WHERE year(holiday_date) BETWEEN 2019 AND 2023 AND holiday_name IS NOT NULL GROUP BY 1)
SELECT month, s.month_num::INT AS month_num, avg_trips_millions, CASE WHEN month IN ('December','January') THEN 'Summer-break' WHEN month IN ('March','April') THEN 'Autumn-peak' WHEN month = 'July' THEN 'Winter-break' WHEN month IN ('September','October') THEN 'Spring-peak' ELSE 'no special term' END AS season, coalesce(h.holidays, 0) AS holidays
FROM s LEFT JOIN h ON s.month_num = h.month_num
