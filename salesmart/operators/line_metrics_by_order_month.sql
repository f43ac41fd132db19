SELECT o.order_month AS customer_order__order_month,
       CAST(sum(f.quantity) AS DECIMAL(25,2)) AS total_items_sold,
       CAST(sum(f.gross_item_sales_amount) AS DECIMAL(25,2)) AS total_gross_sales,
       CAST(sum(f.gross_item_sales_amount) AS DOUBLE) / count(f.gross_item_sales_amount) AS average_gross_sales,
       CAST(sum(f.quantity) AS DOUBLE) / nullif(CAST(sum(f.gross_item_sales_amount) AS DOUBLE), 0) AS average_items_per_sale,
       CAST(sum(f.net_item_sales_amount) AS DECIMAL(26,3)) AS total_supplier_revenue,
       CAST(sum(f.supplier_cost) AS DECIMAL(25,2)) AS total_expense
FROM fct_order_items f JOIN fct_orders o ON f.order_key = o.order_key
GROUP BY 1
