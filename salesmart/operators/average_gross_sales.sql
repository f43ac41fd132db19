SELECT order_date AS metric_time__day,
       CASE WHEN count(gross_item_sales_amount) = 0 THEN NULL
            ELSE CAST(sum(gross_item_sales_amount) AS DOUBLE) / CAST(count(gross_item_sales_amount) AS DOUBLE)
       END AS average_gross_sales
FROM fct_order_items GROUP BY 1
