SELECT CAST(date_trunc('week', order_time) AS DATE) AS metric_time__week,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CASE WHEN count(DISTINCT customer_key) = 0 THEN NULL
            ELSE CAST(sum(gross_item_sales_amount) AS DOUBLE) / CAST(count(DISTINCT customer_key) AS DOUBLE)
       END AS average_revenue_per_customer
FROM fct_orders GROUP BY 1
