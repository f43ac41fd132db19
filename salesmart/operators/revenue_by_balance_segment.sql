, seg AS (SELECT customer_key,
                 CASE WHEN account_balance < 0 THEN 'Bad Debt' WHEN account_balance < 2500 THEN 'Low'
                      WHEN account_balance < 7500 THEN 'Medium' ELSE 'High' END AS segment
          FROM dim_customers)
SELECT CAST(date_trunc('month', f.order_time) AS DATE) AS metric_time__month,
       seg.segment AS customer__customer_balance_segment,
       CAST(sum(f.gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customers,
       CASE WHEN count(DISTINCT f.customer_key) = 0 THEN NULL
            ELSE CAST(sum(f.gross_item_sales_amount) AS DOUBLE) / CAST(count(DISTINCT f.customer_key) AS DOUBLE)
       END AS average_revenue_per_customer
FROM fct_orders f LEFT JOIN seg ON f.customer_key = seg.customer_key
GROUP BY 1, 2
