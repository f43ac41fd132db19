SELECT CAST(date_trunc('hour', order_time) AS TIMESTAMP) AS metric_time__hour,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers
FROM fct_orders GROUP BY 1
