SELECT * FROM customer_tier
