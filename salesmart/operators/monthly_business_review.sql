, spine AS (SELECT CAST(range AS DATE) AS m FROM range(DATE '1990-01-01', DATE '2027-01-01', INTERVAL 1 MONTH)),
  timed AS (SELECT date_trunc('hour', order_time) AS h, customer_key, gross_item_sales_amount AS v
            FROM fct_orders WHERE order_time IS NOT NULL),
  running AS (
    SELECT m, sum(v) AS total, sum(v) FILTER (h > m - INTERVAL 12 MONTH) AS ttm,
           CASE WHEN count(*) FILTER (h > m - INTERVAL 7 DAY) > 0
                THEN count(DISTINCT customer_key) FILTER (h > m - INTERVAL 7 DAY) END AS weekly,
           CASE WHEN count(*) FILTER (h > m - INTERVAL 1 MONTH) > 0
                THEN count(DISTINCT customer_key) FILTER (h > m - INTERVAL 1 MONTH) END AS monthly
    FROM spine JOIN timed ON h <= CAST(m AS TIMESTAMP) GROUP BY 1),
  orders AS (
    SELECT CAST(date_trunc('month', order_time) AS DATE) AS m, sum(gross_item_sales_amount) AS revenue,
           count(DISTINCT customer_key) AS customers
    FROM fct_orders GROUP BY 1),
  lines AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, sum(quantity) AS items,
           sum(gross_item_sales_amount) AS gross, count(gross_item_sales_amount) AS n,
           sum(net_item_sales_amount) AS net, sum(supplier_cost) AS expense
    FROM fct_order_items GROUP BY 1),
  profit AS (SELECT lines.m, revenue - expense AS p FROM orders JOIN lines ON orders.m = lines.m),
  months AS (SELECT m FROM orders UNION SELECT m FROM lines UNION SELECT m FROM running)
SELECT months.m AS metric_time__month, CAST(revenue AS DECIMAL(35,2)) AS total_revenue, customers AS total_customers,
       CAST(revenue AS DOUBLE) / nullif(customers, 0) AS average_revenue_per_customer,
       CAST(total AS DECIMAL(35,2)) AS cumulative_revenue_total, CAST(ttm AS DECIMAL(35,2)) AS cumulative_revenue_ttm,
       weekly AS weekly_customers, monthly AS monthly_customers, CAST(items AS DECIMAL(25,2)) AS total_items_sold,
       CAST(gross AS DECIMAL(25,2)) AS total_gross_sales, CAST(gross AS DECIMAL(25,2)) AS total_supplier_gross_revenue,
       CAST(gross AS DOUBLE) / nullif(n, 0) AS average_gross_sales,
       CAST(items AS DOUBLE) / nullif(CAST(gross AS DOUBLE), 0) AS average_items_per_sale,
       CAST(net AS DECIMAL(26,3)) AS total_supplier_revenue, CAST(expense AS DECIMAL(25,2)) AS total_expense,
       CAST(now.p AS DECIMAL(36,2)) AS total_profit,
       CAST(now.p - earlier.p AS DECIMAL(37,2)) AS total_profit_yoy_difference,
       CASE WHEN earlier.p <> 0 THEN CAST(now.p - earlier.p AS DOUBLE) / CAST(earlier.p AS DOUBLE) * 100 END
           AS total_profit_yoy_pct_change
FROM months
LEFT JOIN orders ON orders.m IS NOT DISTINCT FROM months.m
LEFT JOIN lines ON lines.m = months.m
LEFT JOIN running ON running.m = months.m
LEFT JOIN profit now ON now.m = months.m
LEFT JOIN profit earlier ON earlier.m = CAST(months.m - INTERVAL 12 MONTH AS DATE)
