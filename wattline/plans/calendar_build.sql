-- Hourly calendar from 2026-03-01 to 2026-06-01 (end excluded) with holiday flags.
WITH spine AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00',
                                TIMESTAMPTZ '2026-05-31 23:00:00+00', INTERVAL 1 HOUR)) AS ts
), h AS (SELECT DISTINCT day FROM holiday_dates)
SELECT ts, CAST(dayofmonth(ts) AS INT) AS day_of_month, CAST(dayofyear(ts) AS INT) AS day_of_year,
       CAST(isodow(ts) - 1 AS INT) AS day_of_week, CAST(month(ts) AS INT) AS month_of_year,
       CAST(isodow(ts) >= 6 AS INT) AS week_end,
       CAST(CAST(ts AS DATE) IN (SELECT day FROM h) AS INT) AS holiday,
       CAST(CAST(ts AS DATE) + 1 IN (SELECT day FROM h) AS INT) AS day_before_holiday,
       CAST(CAST(ts AS DATE) - 1 IN (SELECT day FROM h) AS INT) AS day_after_holiday
FROM spine
