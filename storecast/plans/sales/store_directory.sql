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
), firsts AS (
  SELECT store_key, MIN(line_id) AS first_line_id FROM sales WHERE store_key IS NOT NULL GROUP BY store_key
)
SELECT f.store_key, COALESCE(n.store_name, 'Store ' || CAST(f.store_key AS VARCHAR)) AS store_label,
       f.first_line_id, CAST(row_number() OVER (ORDER BY f.first_line_id, f.store_key) AS INTEGER) AS position
FROM firsts f LEFT JOIN names n USING (store_key)
