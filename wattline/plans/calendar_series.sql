-- The eight calendar features as series of the node 'calendar', hourly over
-- 2026-03-01 to 2026-06-01 (end excluded).
WITH spine AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00',
                                TIMESTAMPTZ '2026-05-31 23:00:00+00', INTERVAL 1 HOUR)) AS ts
), h AS (SELECT DISTINCT day FROM holiday_dates),
cal AS (
  SELECT ts, dayofmonth(ts) AS day_of_month, dayofyear(ts) AS day_of_year,
         isodow(ts) - 1 AS day_of_week, month(ts) AS month_of_year,
         CAST(isodow(ts) >= 6 AS INT) AS week_end,
         CAST(CAST(ts AS DATE) IN (SELECT day FROM h) AS INT) AS holiday,
         CAST(CAST(ts AS DATE) + 1 IN (SELECT day FROM h) AS INT) AS day_before_holiday,
         CAST(CAST(ts AS DATE) - 1 IN (SELECT day FROM h) AS INT) AS day_after_holiday
  FROM spine
)
SELECT sensor_id, 'calendar' AS node_id, 'N/A' AS unit, ts, CAST(value AS DOUBLE) AS value
FROM (UNPIVOT cal ON day_of_month, day_of_year, day_of_week, month_of_year, week_end, holiday,
      day_before_holiday, day_after_holiday INTO NAME sensor_id VALUE value)
