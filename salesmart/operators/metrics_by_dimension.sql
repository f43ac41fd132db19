SELECT dc.region AS customer__customer_region, ds.region AS supplier__supplier_region,
       o.priority_code AS customer_order__order_priority_code,
       CAST(sum(f.gross_item_sales_amount) AS DECIMAL(25,2)) AS total_gross_sales,
       CAST(sum(f.supplier_cost) AS DECIMAL(25,2)) AS total_expense,
       CASE WHEN count(f.gross_item_sales_amount) = 0 THEN NULL
            ELSE CAST(sum(f.gross_item_sales_amount) AS DOUBLE) / CAST(count(f.gross_item_sales_amount) AS DOUBLE)
       END AS average_gross_sales
FROM fct_order_items f
LEFT JOIN dim_customers dc ON f.customer_key = dc.customer_key
LEFT JOIN dim_suppliers ds ON f.supplier_key = ds.supplier_key
LEFT JOIN fct_orders o ON f.order_key = o.order_key
GROUP BY 1, 2, 3
