SELECT CAST(date_trunc('quarter', order_time) AS DATE) AS metric_time__quarter,
       clerk_name AS customer_order__clerk_on_order, count(*) AS order_count,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue,
       CAST(sum(gross_item_sales_amount) AS DOUBLE) / count(*) AS revenue_per_order
FROM fct_orders GROUP BY 1, 2
