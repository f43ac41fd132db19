, spine AS (SELECT range AS t FROM range(TIMESTAMP '1990-01-01 00:00:00', TIMESTAMP '2027-01-01 00:00:00', INTERVAL 1 HOUR)),
  timed AS (SELECT date_trunc('hour', order_time) AS h, gross_item_sales_amount AS v
            FROM fct_orders WHERE order_time IS NOT NULL)
SELECT spine.t AS metric_time__hour, CAST(sum(timed.v) AS DECIMAL(35,2)) AS cumulative_revenue_ttm
FROM spine JOIN timed
  ON timed.h <= spine.t
 AND timed.h > spine.t - INTERVAL 12 MONTH
GROUP BY 1
