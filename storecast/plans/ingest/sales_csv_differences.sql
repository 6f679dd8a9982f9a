-- The files' fields hold no commas, so quotes can be dropped before the split.
WITH lines AS (
  SELECT string_split(replace(line, '"', ''), ',') AS f FROM sales_csv WHERE line <> ''
), fields AS (
  SELECT NULLIF(f[1], '') AS day_text, NULLIF(f[2], '') AS key_text, NULLIF(f[3], '') AS money_text
  FROM lines WHERE len(f) = 3
), both_sides AS (
  SELECT 'csv' AS side, day_text, TRY_CAST(key_text AS BIGINT) AS store_key,
         TRY_CAST(money_text AS DECIMAL(18,4)) AS amount
  FROM fields
  WHERE COALESCE(regexp_full_match(key_text, '[+-]?[0-9]+'), TRUE)
    AND COALESCE(regexp_full_match(money_text, '[+-]?([0-9]+([.][0-9]{0,4})?|[.][0-9]{1,4})'), TRUE)
  UNION ALL
  SELECT 'feed', business_date, store_key, net_sales_usd FROM (SELECT DISTINCT * FROM pos_sales) t
), dated AS (
  SELECT side, store_key, amount,
         CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(day_text, '%m/%d/%Y') AS DATE)
         END AS ds
  FROM both_sides
), days AS (
  SELECT store_key, ds,
         COUNT(*) FILTER (side = 'csv') AS csv_rows, COUNT(*) FILTER (side = 'feed') AS feed_rows,
         CAST(COALESCE(SUM(amount) FILTER (side = 'csv'), 0) AS DECIMAL(28,4)) AS csv_sales,
         CAST(COALESCE(SUM(amount) FILTER (side = 'feed'), 0) AS DECIMAL(28,4)) AS feed_sales
  FROM dated WHERE store_key IS NOT NULL AND ds IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(csv_sales - feed_sales AS DECIMAL(28,4)) AS difference
FROM days WHERE csv_rows <> feed_rows OR csv_sales <> feed_sales
