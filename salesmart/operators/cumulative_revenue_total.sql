, spine AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '1990-01-01', DATE '2027-01-01', INTERVAL 1 DAY)),
  timed AS (SELECT date_trunc('hour', order_time) AS h, gross_item_sales_amount AS v
            FROM fct_orders WHERE order_time IS NOT NULL)
SELECT spine.d AS metric_time__day, CAST(sum(timed.v) AS DECIMAL(35,2)) AS cumulative_revenue_total
FROM spine JOIN timed ON timed.h <= CAST(spine.d AS TIMESTAMP)
GROUP BY 1
