SELECT o.* FROM stg_orders o
WHERE o.customer_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_key = o.customer_key)
