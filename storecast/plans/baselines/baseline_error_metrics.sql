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
  SELECT store_key, ds, y, row_number() OVER (PARTITION BY store_key ORDER BY ds) AS r,
         COUNT(*) OVER (PARTITION BY store_key) AS n,
         CAST(date_diff('day', DATE '1970-01-01', ds) AS BIGINT) % 7 AS wd
  FROM store_days
), means AS (
  SELECT store_key, wd, AVG(y) AS yhat FROM split WHERE r <= floor(0.8 * n) GROUP BY store_key, wd
), pairs AS (
  SELECT s.store_key, s.ds, s.y, m.yhat FROM split s JOIN means m USING (store_key, wd) WHERE s.r > floor(0.8 * n)
), e AS (
  SELECT store_key, y, yhat,
         CASE WHEN y <> 0 THEN abs((y - yhat) / y) * 100 END AS ape,
         CASE WHEN y <> 0 THEN abs((y - yhat) / y) * 100 WHEN yhat <> 0 THEN CAST('Infinity' AS DOUBLE) END AS ape_all
  FROM pairs
)
SELECT store_key, COUNT(*) AS n_pairs, AVG(ape) AS mape, median(ape) AS mdape,
       AVG(ape_all) AS mape_all, median(ape_all) AS mdape_all,
       AVG((y - yhat) * (y - yhat)) AS mse, sqrt(AVG((y - yhat) * (y - yhat))) AS rmse
FROM e GROUP BY store_key
