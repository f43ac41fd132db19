SELECT CAST(date_trunc('month', f.order_time) AS DATE) AS metric_time__month,
       dc.region AS customer__customer_region,
       CAST(sum(f.gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customers
FROM fct_orders f LEFT JOIN dim_customers dc ON f.customer_key = dc.customer_key
GROUP BY 1, 2
