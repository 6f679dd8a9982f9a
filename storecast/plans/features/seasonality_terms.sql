WITH sales AS (
  SELECT line_id, store_key, net_sales_usd, loaded_at,
         CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(business_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(business_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(business_date, '%m/%d/%Y') AS DATE)
         END AS business_date
  FROM (SELECT DISTINCT * FROM pos_sales) t
), dates AS (
  SELECT DISTINCT business_date AS ds FROM sales WHERE business_date IS NOT NULL
), fdates AS (
  SELECT ds FROM dates
  UNION ALL
  SELECT CAST(d AS DATE) FROM (SELECT MAX(ds) AS m FROM dates) x,
         generate_series(x.m + INTERVAL 1 DAY, x.m + INTERVAL 90 DAY, INTERVAL 1 DAY) g(d)
)
SELECT ds, [sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.017202423838958484), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.017202423838958484), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.03440484767791697), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.03440484767791697), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.05160727151687545), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.05160727151687545), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.06880969535583394), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.06880969535583394), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.08601211919479242), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.08601211919479242), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.1032145430337509), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.1032145430337509), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.12041696687270939), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.12041696687270939), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.13761939071166787), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.13761939071166787), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.15482181455062635), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.15482181455062635), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.17202423838958483), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.17202423838958483)] AS yearly, [sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.8975979010256552), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 0.8975979010256552), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 1.7951958020513104), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 1.7951958020513104), sin(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 2.6927937030769655), cos(CAST(date_diff('day', DATE '1970-01-01', ds) AS DOUBLE) * 2.6927937030769655)] AS weekly FROM fdates
