SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(25,2)) AS gross_revenue
FROM fct_order_items GROUP BY 1
