SELECT order_date AS metric_time__day,
       CASE WHEN sum(gross_item_sales_amount) = 0 THEN NULL
            ELSE CAST(sum(quantity) AS DOUBLE) / CAST(sum(gross_item_sales_amount) AS DOUBLE)
       END AS average_items_per_sale
FROM fct_order_items GROUP BY 1
