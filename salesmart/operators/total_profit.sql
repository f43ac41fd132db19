, rev AS (SELECT CAST(order_time AS DATE) AS d, CAST(sum(gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue
          FROM fct_orders GROUP BY 1),
  exp AS (SELECT order_date AS d, CAST(sum(supplier_cost) AS DECIMAL(25,2)) AS total_expense
          FROM fct_order_items GROUP BY 1)
SELECT coalesce(rev.d, exp.d) AS metric_time__day, total_revenue, total_expense,
       CAST(total_revenue - total_expense AS DECIMAL(36,2)) AS total_profit
FROM rev FULL OUTER JOIN exp ON rev.d IS NOT DISTINCT FROM exp.d
