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
  SELECT store_key, COUNT(*) AS n, MAX(ds) AS last_ds FROM store_days GROUP BY store_key
), frame AS (
  SELECT d.store_key, d.ds, false AS is_future FROM store_days d JOIN ext e USING (store_key) WHERE e.n >= 2
  UNION ALL
  SELECT e.store_key, CAST(g AS DATE), true FROM ext e,
         generate_series(e.last_ds + INTERVAL 1 DAY, e.last_ds + INTERVAL 90 DAY, INTERVAL 1 DAY) s(g)
  WHERE e.n >= 2
), numbered AS (
  SELECT store_key, ds, row_number() OVER (PARTITION BY store_key ORDER BY ds) - 1 AS i,
         COUNT(*) OVER (PARTITION BY store_key) AS n,
         MIN(ds) OVER (PARTITION BY store_key) AS first_ds,
         MAX(ds) OVER (PARTITION BY store_key) AS last_ds
  FROM store_days
), params AS (
  SELECT DISTINCT store_key, n, first_ds, last_ds, CAST(floor(0.8 * n) AS BIGINT) AS h,
         LEAST(25, CAST(floor(0.8 * n) AS BIGINT) - 1) AS s
  FROM numbered WHERE n >= 2
), cps AS (
  SELECT p.store_key, list_sort(list(date_diff('day', p.first_ds, x.ds) / date_diff('day', p.first_ds, p.last_ds))) AS changepoints
  FROM params p JOIN numbered x USING (store_key)
  WHERE p.s >= 1 AND x.i IN (SELECT CAST(round_even(j * (p.h - 1) / p.s, 0) AS BIGINT) FROM generate_series(1, p.s) g(j))
  GROUP BY p.store_key
), tt AS (
  SELECT f.store_key, f.ds, date_diff('day', p.first_ds, f.ds) / date_diff('day', p.first_ds, p.last_ds) AS t,
         COALESCE(c.changepoints, CAST([] AS DOUBLE[])) AS changepoints
  FROM frame f JOIN params p USING (store_key) LEFT JOIN cps c USING (store_key)
)
SELECT store_key, ds, t, changepoints, list_transform(changepoints, lambda c: greatest(t - c, 0.0)) AS basis FROM tt
