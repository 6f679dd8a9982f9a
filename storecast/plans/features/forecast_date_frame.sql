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
), hol_dates AS (SELECT ds FROM store_days), span AS (
  SELECT MIN(year(ds)) AS y0, MAX(year(ds)) + 1 AS y1 FROM hol_dates
), years AS (
  SELECT y0, y1, CAST(g AS INTEGER) AS yr FROM span, generate_series(y0, y1 + 1) s(g)
), fixed(name, m, d, since) AS (
  VALUES ('New Year''s Day', 1, 1, 0), ('Juneteenth National Independence Day', 6, 19, 2021),
         ('Independence Day', 7, 4, 0), ('Veterans Day', 11, 11, 0), ('Christmas Day', 12, 25, 0)
), fixed_days AS (
  SELECT y0, y1, name, make_date(yr, m, d) AS ds FROM years, fixed WHERE yr >= since
), floating(name, m, dow, nth) AS (
  VALUES ('Martin Luther King Jr. Day', 1, 1, 3), ('Washington''s Birthday', 2, 1, 3),
         ('Memorial Day', 5, 1, -1), ('Labor Day', 9, 1, 1), ('Columbus Day', 10, 1, 2),
         ('Thanksgiving', 11, 4, 4)
), month_days AS (
  SELECT y0, y1, name, nth, CAST(make_date(yr, m, 1) + CAST(k AS INTEGER) AS DATE) AS ds,
         m AS mon, dow
  FROM years, floating, generate_series(0, 30) s(k)
), floating_days AS (
  SELECT y0, y1, name, ds FROM (
    SELECT *, row_number() OVER (PARTITION BY y0, name, year(ds) ORDER BY ds) AS i,
              row_number() OVER (PARTITION BY y0, name, year(ds) ORDER BY ds DESC) AS j
    FROM month_days WHERE month(ds) = mon AND dayofweek(ds) = dow) x
  WHERE (nth > 0 AND i = nth) OR (nth = -1 AND j = 1)
), all_days AS (
  SELECT y0, y1, ds, name AS holiday FROM fixed_days
  UNION ALL
  SELECT y0, y1, CAST(CASE dayofweek(ds) WHEN 6 THEN ds - 1 ELSE ds + 1 END AS DATE),
         name || ' (observed)'
  FROM fixed_days WHERE dayofweek(ds) IN (0, 6)
  UNION ALL
  SELECT y0, y1, ds, name FROM floating_days
), calendar AS (
  SELECT ds, holiday FROM all_days WHERE year(ds) BETWEEN y0 AND y1
)
SELECT store_key, ds, is_future, CAST(ds IN (SELECT ds FROM calendar) AS INTEGER) AS is_holiday FROM frame
