SELECT order_date AS metric_time__day,
       CAST(sum(net_item_sales_amount) AS DECIMAL(26,3)) AS total_supplier_revenue
FROM fct_order_items GROUP BY 1
