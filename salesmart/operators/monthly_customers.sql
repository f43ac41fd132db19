, spine AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '1990-01-01', DATE '2027-01-01', INTERVAL 1 DAY)),
  timed AS (SELECT date_trunc('hour', order_time) AS h, customer_key
            FROM fct_orders WHERE order_time IS NOT NULL)
SELECT spine.d AS metric_time__day, CAST(count(DISTINCT timed.customer_key) AS BIGINT) AS monthly_customers
FROM spine JOIN timed
  ON timed.h <= CAST(spine.d AS TIMESTAMP)
 AND timed.h > CAST(spine.d AS TIMESTAMP) - INTERVAL 1 MONTH
GROUP BY 1
