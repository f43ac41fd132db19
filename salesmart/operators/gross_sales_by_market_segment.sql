SELECT CAST(date_trunc('year', f.order_date) AS DATE) AS metric_time__year,
       dc.market_segment AS customer__customer_market_segment,
       CAST(sum(f.gross_item_sales_amount) AS DECIMAL(25,2)) AS total_gross_sales,
       CAST(sum(f.quantity) AS DECIMAL(25,2)) AS total_items_sold
FROM fct_order_items f LEFT JOIN dim_customers dc ON f.customer_key = dc.customer_key
GROUP BY 1, 2
