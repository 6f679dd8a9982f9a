SELECT store_key, store_name, state, record_no, updated_at FROM store_master
QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY record_no DESC) = 1
