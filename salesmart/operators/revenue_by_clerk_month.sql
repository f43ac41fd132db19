SELECT order_month AS metric_time__month, clerk_name AS customer_order__clerk_on_order,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue,
       CAST(sum(order_count) AS BIGINT) AS order_count
FROM fct_orders GROUP BY 1, 2
