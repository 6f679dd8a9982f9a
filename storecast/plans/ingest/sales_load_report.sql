-- What each day's load brought, and which store-days it restated.
WITH tickets AS (
    SELECT line_id, any_value(loaded_at)::date AS load_date, any_value(store_key) AS store_key,
           any_value(net_sales_usd) AS amount, any_value(business_date) AS date_text, count(*) AS copies
    FROM pos_sales GROUP BY line_id
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_text, '%Y-%m-%d')
                   WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_text, '%m/%d/%Y')
              END::date AS ds
    FROM tickets
), marked AS (
    SELECT t.*, store_key IS NOT NULL AND ds IS NOT NULL AND EXISTS (
               SELECT 1 FROM typed e WHERE e.store_key = t.store_key AND e.ds = t.ds AND e.load_date < t.load_date) AS restated
    FROM typed t
)
SELECT load_date, sum(copies)::bigint AS n_rows, count(*) AS n_tickets,
       count(*) FILTER (date_text IS NULL) AS n_undated,
       count(*) FILTER (date_text IS NOT NULL AND ds IS NULL) AS n_invalid_date,
       count(*) FILTER (store_key IS NULL) AS n_no_store,
       count(*) FILTER (store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM store_master)) AS n_unlisted,
       count(*) FILTER (amount IS NULL) AS n_no_amount,
       count(DISTINCT (store_key, ds)) FILTER (restated) AS restated_days,
       count(DISTINCT store_key) FILTER (restated) AS restated_stores,
       coalesce(sum(amount) FILTER (restated), 0)::decimal(28, 4) AS restated_sales
FROM marked GROUP BY load_date
