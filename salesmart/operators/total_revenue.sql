SELECT CAST(order_time AS DATE) AS metric_time__day,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue
FROM fct_orders GROUP BY 1
