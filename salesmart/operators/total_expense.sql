SELECT order_date AS metric_time__day, CAST(sum(supplier_cost) AS DECIMAL(25,2)) AS total_expense
FROM fct_order_items GROUP BY 1
