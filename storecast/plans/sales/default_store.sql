WITH names AS (
  SELECT store_key, store_name FROM store_master
  QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY record_no DESC) = 1
), first AS (
  SELECT store_key FROM pos_sales WHERE store_key IS NOT NULL ORDER BY line_id LIMIT 1
)
SELECT f.store_key, COALESCE(n.store_name, 'Store ' || CAST(f.store_key AS VARCHAR)) AS store_label
FROM first f LEFT JOIN names n USING (store_key)
