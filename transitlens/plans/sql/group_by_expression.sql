WITH hols AS (
  SELECT day_text,
         CASE WHEN regexp_full_match(trim(day_text, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(trim(day_text, ' ' || chr(9) || chr(10) || chr(13)), '%d/%m/%Y')::DATE END AS holiday_date,
         nullif(trim(holiday_name, ' ' || chr(9) || chr(10) || chr(13)), '') AS holiday_name
  FROM holiday_calendar
) SELECT month(holiday_date)::INT AS month, count(*) AS rows FROM hols GROUP BY 1
