WITH sales AS (
  SELECT line_id, store_key, net_sales_usd, loaded_at,
         CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(business_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(business_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(business_date, '%m/%d/%Y') AS DATE)
         END AS business_date
  FROM (SELECT DISTINCT * FROM pos_sales) t
), promos AS (
  SELECT promo_row AS promo_id, platform,
         CASE WHEN regexp_full_match(start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END AS end_date
  FROM promo_periods
), matched AS (
  SELECT s.line_id, s.store_key, s.business_date, s.net_sales_usd, p.promo_id, p.platform
  FROM sales s JOIN promos p ON s.business_date BETWEEN p.start_date AND p.end_date
  WHERE s.store_key IS NOT NULL
)
SELECT CAST(d AS DATE) AS ds, COUNT(*) AS n_promotions, COUNT(DISTINCT platform) AS n_platforms
FROM promos p, generate_series(p.start_date, p.end_date, INTERVAL 1 DAY) g(d)
WHERE p.start_date <= p.end_date GROUP BY 1
