SELECT order_date AS metric_time__day,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(25,2)) AS total_gross_sales
FROM fct_order_items GROUP BY 1
