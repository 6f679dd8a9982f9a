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
), store_days AS (SELECT store_key, ds, COALESCE(y0, 0.0) AS y FROM days), gaps AS (
  SELECT store_key, ds, date_diff('day', lag(ds) OVER (PARTITION BY store_key ORDER BY ds), ds) AS gap FROM store_days
), agg AS (
  SELECT store_key, COUNT(*) AS n, CAST(date_diff('day', MIN(ds), MAX(ds)) AS INTEGER) AS span_days,
         CAST(MIN(gap) AS INTEGER) AS min_gap_days FROM gaps GROUP BY store_key
)
SELECT store_key, span_days, min_gap_days, span_days >= 730 AS yearly,
       span_days >= 14 AND min_gap_days < 7 AS weekly
FROM agg WHERE n >= 2
