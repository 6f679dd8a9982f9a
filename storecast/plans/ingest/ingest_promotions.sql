WITH p AS (
  SELECT promo_row AS promo_id,
         CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END AS end_date,
         promo_type, offer, item, cash_amount, percentage, platform, frequency, day_of_week,
         channel, coverage, regional_coverage
  FROM promo_periods
)
SELECT *, COALESCE(start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date, false) AS is_valid,
       CAST(CASE WHEN end_date >= start_date THEN date_diff('day', start_date, end_date) + 1 ELSE 0 END AS INTEGER) AS n_days
FROM p
