SELECT CAST(order_time AS DATE) AS metric_time__day,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers
FROM fct_orders GROUP BY 1
