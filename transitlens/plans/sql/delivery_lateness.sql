WITH r AS (
  SELECT DISTINCT record_id, reporting_unit, year, CASE lower(trim(month, ' ' || chr(9) || chr(10) || chr(13))) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS month_num, loaded_at FROM trip_counts),
d AS (SELECT *, date_diff('day', last_day(make_date(year, month_num, 1)), CAST(loaded_at AS DATE)) AS delay FROM r)
SELECT reporting_unit, year, count(*) AS records, count(*) FILTER (WHERE delay > 45) AS late_records, max(delay) AS max_days_late
FROM d GROUP BY 1, 2
