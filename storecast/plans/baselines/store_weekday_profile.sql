WITH sales AS (
  SELECT store_key, net_sales_usd,
         CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(business_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(business_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(business_date, '%m/%d/%Y') AS DATE)
         END AS business_date
  FROM (SELECT DISTINCT * FROM pos_sales) t
), days AS (
  SELECT store_key, business_date AS ds, COALESCE(CAST(SUM(net_sales_usd) AS DOUBLE), 0.0) AS y
  FROM sales WHERE store_key IS NOT NULL AND business_date IS NOT NULL
  GROUP BY store_key, business_date
), split AS (
  SELECT store_key, ds, y, row_number() OVER (PARTITION BY store_key ORDER BY ds) AS r,
         COUNT(*) OVER (PARTITION BY store_key) AS n
  FROM days
)
SELECT store_key, CAST(isodow(ds) AS INTEGER) AS weekday, dayname(ds) AS weekday_name,
       COUNT(*) AS n_days, AVG(y) AS mean_y
FROM split WHERE r <= floor(0.8 * n)
GROUP BY store_key, isodow(ds), dayname(ds)
