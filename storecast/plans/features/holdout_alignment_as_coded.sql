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
), store_days AS (SELECT store_key, ds, COALESCE(y0, 0.0) AS y FROM days), split AS (
  SELECT store_key, ds, row_number() OVER (PARTITION BY store_key ORDER BY ds) AS r,
         COUNT(*) OVER (PARTITION BY store_key) AS n
  FROM store_days
), s2 AS (
  SELECT *, CAST(floor(0.8 * n) AS BIGINT) AS tn FROM split
), lt AS (
  SELECT store_key, MAX(ds) AS last_train FROM s2 WHERE r <= tn GROUP BY store_key
), test AS (
  SELECT s.store_key, s.ds, s.r, s.tn, s.tn + 90 - s.n + s.r AS pos, l.last_train
  FROM s2 s JOIN lt l USING (store_key) WHERE s.r > s.tn AND s.tn >= 2
), paired AS (
  SELECT t.store_key, t.ds AS test_ds,
         CASE WHEN t.pos <= t.tn THEN tr.ds ELSE CAST(t.last_train + CAST(t.pos - t.tn AS INTEGER) AS DATE) END AS frame_ds,
         CAST(t.pos - t.r AS INTEGER) AS row_offset
  FROM test t LEFT JOIN s2 tr ON tr.store_key = t.store_key AND tr.r = t.pos
)
SELECT store_key, test_ds, frame_ds, row_offset, CAST(date_diff('day', test_ds, frame_ds) AS INTEGER) AS day_offset FROM paired
