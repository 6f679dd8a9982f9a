WITH sales AS (
  SELECT store_key, net_sales_usd,
         CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(business_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(business_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(business_date, '%m/%d/%Y') AS DATE)
         END AS ds
  FROM (SELECT DISTINCT * FROM pos_sales) t
), days AS (
  SELECT store_key, ds, COALESCE(SUM(net_sales_usd), 0) AS y
  FROM sales WHERE store_key IS NOT NULL AND ds IS NOT NULL GROUP BY 1, 2
), promos AS (
  SELECT promo_row AS promo_id, platform,
         CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS first_day,
         CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END AS last_day
  FROM promo_periods
), periods AS (
  SELECT *, CAST(last_day - first_day + 1 AS INTEGER) AS n FROM promos WHERE last_day >= first_day
)
SELECT p.promo_id, d.store_key, p.platform,
       COUNT(*) FILTER (d.ds < p.first_day) AS before_days,
       COUNT(*) FILTER (d.ds BETWEEN p.first_day AND p.last_day) AS during_days,
       COUNT(*) FILTER (d.ds > p.last_day) AS after_days,
       CAST(SUM(d.y) FILTER (d.ds < p.first_day) AS DOUBLE) / NULLIF(COUNT(*) FILTER (d.ds < p.first_day), 0) AS before_avg,
       CAST(SUM(d.y) FILTER (d.ds BETWEEN p.first_day AND p.last_day) AS DOUBLE) / NULLIF(COUNT(*) FILTER (d.ds BETWEEN p.first_day AND p.last_day), 0) AS during_avg,
       CAST(SUM(d.y) FILTER (d.ds > p.last_day) AS DOUBLE) / NULLIF(COUNT(*) FILTER (d.ds > p.last_day), 0) AS after_avg
FROM periods p JOIN days d ON d.ds BETWEEN p.first_day - p.n AND p.last_day + p.n
GROUP BY 1, 2, 3
HAVING COUNT(*) FILTER (d.ds BETWEEN p.first_day AND p.last_day) > 0
