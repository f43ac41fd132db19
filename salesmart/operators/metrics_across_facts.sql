, rev AS (SELECT CAST(date_trunc('month', f.order_time) AS DATE) AS m, dc.market_segment AS seg,
                 CAST(sum(f.gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue
          FROM fct_orders f LEFT JOIN dim_customers dc ON f.customer_key = dc.customer_key GROUP BY 1, 2),
  lin AS (SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS m, dc.market_segment AS seg,
                 CAST(sum(f.gross_item_sales_amount) AS DECIMAL(25,2)) AS total_gross_sales,
                 CAST(sum(f.supplier_cost) AS DECIMAL(25,2)) AS total_expense
          FROM fct_order_items f LEFT JOIN dim_customers dc ON f.customer_key = dc.customer_key GROUP BY 1, 2)
SELECT coalesce(rev.m, lin.m) AS metric_time__month, coalesce(rev.seg, lin.seg) AS customer__customer_market_segment,
       total_revenue, total_gross_sales, total_expense,
       CAST(total_revenue - total_expense AS DECIMAL(36,2)) AS total_profit
FROM rev FULL OUTER JOIN lin ON rev.m IS NOT DISTINCT FROM lin.m AND rev.seg IS NOT DISTINCT FROM lin.seg
