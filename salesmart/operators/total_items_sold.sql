SELECT order_date AS metric_time__day, CAST(sum(quantity) AS DECIMAL(25,2)) AS total_items_sold
FROM fct_order_items GROUP BY 1
