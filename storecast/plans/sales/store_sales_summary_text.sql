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
), totals AS (
  SELECT store_key, COUNT(*) AS n_rows, CAST(COALESCE(SUM(net_sales_usd), 0) AS DECIMAL(28,4)) AS total_sales
  FROM sales WHERE store_key IS NOT NULL GROUP BY store_key
)
SELECT t.store_key, COALESCE(n.store_name, 'Store ' || CAST(t.store_key AS VARCHAR)) AS store_label,
       t.n_rows, t.total_sales, '$' || CAST(CAST(round(t.total_sales, 2) AS DECIMAL(28,2)) AS VARCHAR) AS total_text
FROM totals t LEFT JOIN names n USING (store_key)
