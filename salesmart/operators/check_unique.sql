SELECT order_item_key, CAST(count(*) AS BIGINT) AS n_records
FROM stg_line_items WHERE order_item_key IS NOT NULL
GROUP BY order_item_key HAVING count(*) > 1
