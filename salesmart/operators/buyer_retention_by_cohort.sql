, taken AS (SELECT customer_key, CAST(date_trunc('month', order_time) AS DATE) AS m, gross_item_sales_amount AS v
            FROM fct_orders WHERE customer_key IS NOT NULL AND order_time IS NOT NULL),
  firsts AS (SELECT customer_key, min(m) AS cohort_month FROM taken GROUP BY 1),
  sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_buyers,
       count(DISTINCT customer_key) / CAST(cohort_size AS DOUBLE) AS retention_rate,
       CAST(sum(v) AS DECIMAL(35,2)) AS total_revenue
FROM taken JOIN firsts USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, m, cohort_size
