SELECT * FROM stg_orders WHERE order_key IS NULL
