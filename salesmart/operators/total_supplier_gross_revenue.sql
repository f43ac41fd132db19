SELECT order_date AS metric_time__day,
       CAST(sum(gross_item_sales_amount) AS DECIMAL(25,2)) AS total_supplier_gross_revenue
FROM fct_order_items GROUP BY 1
