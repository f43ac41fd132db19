, rev AS (SELECT CAST(date_trunc('month', order_time) AS DATE) AS m,
                 CAST(sum(gross_item_sales_amount) AS DECIMAL(35,2)) AS r
          FROM fct_orders WHERE order_time IS NOT NULL GROUP BY 1),
  exp AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, CAST(sum(supplier_cost) AS DECIMAL(25,2)) AS e
          FROM fct_order_items GROUP BY 1),
  profit AS (SELECT coalesce(rev.m, exp.m) AS m, rev.r - exp.e AS p
             FROM rev FULL OUTER JOIN exp ON rev.m = exp.m),
  months AS (SELECT m FROM profit UNION SELECT CAST(m + INTERVAL 12 MONTH AS DATE) FROM profit)
SELECT months.m AS metric_time__month, CAST(cur.p - pri.p AS DECIMAL(37,2)) AS total_profit_yoy_difference
FROM months
LEFT JOIN profit cur ON cur.m = months.m
LEFT JOIN profit pri ON pri.m = CAST(months.m - INTERVAL 12 MONTH AS DATE)
