, rev AS (SELECT CAST(date_trunc('month', f.order_time) AS DATE) AS m, dc.region,
                 CAST(sum(f.gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue
          FROM fct_orders f LEFT JOIN dim_customers dc ON f.customer_key = dc.customer_key GROUP BY 1, 2),
  exp AS (SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS m, dc.region,
                 CAST(sum(f.supplier_cost) AS DECIMAL(25,2)) AS total_expense,
                 CAST(sum(f.net_item_sales_amount) AS DECIMAL(26,3)) AS total_supplier_revenue
          FROM fct_order_items f LEFT JOIN dim_customers dc ON f.customer_key = dc.customer_key GROUP BY 1, 2)
SELECT coalesce(rev.m, exp.m) AS metric_time__month, coalesce(rev.region, exp.region) AS customer__customer_region,
       total_revenue, total_expense, total_supplier_revenue,
       CAST(total_revenue - total_expense AS DECIMAL(36,2)) AS total_profit
FROM rev FULL OUTER JOIN exp ON rev.m IS NOT DISTINCT FROM exp.m AND rev.region IS NOT DISTINCT FROM exp.region
