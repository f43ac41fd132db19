SELECT order_key, total_price FROM stg_orders WHERE total_price < 0
