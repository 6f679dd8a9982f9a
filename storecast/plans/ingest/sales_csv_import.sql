-- The files' fields hold no commas, so quotes can be dropped before the split.
WITH lines AS (
  SELECT line_no, string_split(replace(line, '"', ''), ',') AS f FROM sales_csv WHERE line <> ''
), fields AS (
  SELECT line_no, NULLIF(f[1], '') AS day_text, NULLIF(f[2], '') AS key_text, NULLIF(f[3], '') AS money_text
  FROM lines WHERE len(f) = 3
), typed AS (
  SELECT line_no, day_text, TRY_CAST(key_text AS BIGINT) AS store_key, TRY_CAST(money_text AS DECIMAL(18,4)) AS net_sales_usd,
         CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(day_text, '%m/%d/%Y') AS DATE)
         END AS business_date
  FROM fields
  WHERE COALESCE(regexp_full_match(key_text, '[+-]?[0-9]+'), TRUE)
    AND COALESCE(regexp_full_match(money_text, '[+-]?([0-9]+([.][0-9]{0,4})?|[.][0-9]{1,4})'), TRUE)
)
SELECT line_no, business_date, store_key, net_sales_usd
FROM typed WHERE day_text IS NULL OR business_date IS NOT NULL
