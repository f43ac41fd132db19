SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS metric_time__month,
       ds.nation AS supplier__supplier_nation, ds.region AS supplier__supplier_region,
       CAST(sum(f.net_item_sales_amount) AS DECIMAL(26,3)) AS total_supplier_revenue,
       CAST(sum(f.supplier_cost) AS DECIMAL(25,2)) AS total_expense
FROM fct_order_items f LEFT JOIN dim_suppliers ds ON f.supplier_key = ds.supplier_key
GROUP BY 1, 2, 3
