SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS metric_time__month,
       o.status_code AS customer_order__order_status_code,
       o.priority_code AS customer_order__order_priority_code,
       CAST(sum(f.quantity) AS DECIMAL(25,2)) AS total_items_sold,
       CAST(sum(f.gross_item_sales_amount) AS DECIMAL(25,2)) AS total_gross_sales
FROM fct_order_items f LEFT JOIN fct_orders o ON f.order_key = o.order_key
GROUP BY 1, 2, 3
