, band AS (SELECT supplier_key,
                  CASE WHEN account_balance < 0 THEN 'Negative Balance' WHEN account_balance < 5000 THEN 'Low'
                       WHEN account_balance < 15000 THEN 'Medium' ELSE 'High' END AS band
           FROM dim_suppliers)
SELECT CAST(date_trunc('quarter', f.order_date) AS DATE) AS metric_time__quarter,
       band.band AS supplier__supplier_account_balance,
       CAST(sum(f.net_item_sales_amount) AS DECIMAL(26,3)) AS total_supplier_revenue,
       CAST(sum(f.supplier_cost) AS DECIMAL(25,2)) AS total_expense
FROM fct_order_items f LEFT JOIN band ON f.supplier_key = band.supplier_key
GROUP BY 1, 2
