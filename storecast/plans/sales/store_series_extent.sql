WITH sales AS (
  SELECT line_id, store_key, net_sales_usd, loaded_at,
         CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(business_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(business_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(business_date, '%m/%d/%Y') AS DATE)
         END AS business_date
  FROM (SELECT DISTINCT * FROM pos_sales) t
), days AS (
  SELECT store_key, business_date AS ds, CAST(SUM(net_sales_usd) AS DOUBLE) AS y0
  FROM sales WHERE store_key IS NOT NULL AND business_date IS NOT NULL
  GROUP BY store_key, business_date
), store_days AS (SELECT store_key, ds, COALESCE(y0, 0.0) AS y FROM days), ext AS (
  SELECT store_key, COUNT(*) AS n_days, MIN(ds) AS first_ds, MAX(ds) AS last_ds FROM store_days GROUP BY store_key
)
SELECT store_key, n_days, first_ds, last_ds, CAST(date_diff('day', first_ds, last_ds) + 1 - n_days AS BIGINT) AS missing_days,
       CAST(floor(n_days * 0.8) AS BIGINT) AS n_train, floor(n_days * 0.8) >= 2 AS can_fit
FROM ext
