WITH sales AS (
  SELECT line_id, store_key, net_sales_usd, loaded_at,
         CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(business_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(business_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(business_date, '%m/%d/%Y') AS DATE)
         END AS business_date
  FROM (SELECT DISTINCT * FROM pos_sales) t
), names AS (
  SELECT store_key, store_name FROM store_master
  QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY record_no DESC) = 1
), days AS (
  SELECT store_key, business_date AS ds, CAST(SUM(net_sales_usd) AS DOUBLE) AS y0
  FROM sales WHERE store_key IS NOT NULL AND business_date IS NOT NULL
  GROUP BY store_key, business_date
), store_days AS (SELECT store_key, ds, COALESCE(y0, 0.0) AS y FROM days)
SELECT d.store_key, COALESCE(n.store_name, 'Store ' || CAST(d.store_key AS VARCHAR)) AS store_label, d.ds, d.y
FROM store_days d LEFT JOIN names n USING (store_key)
