SELECT * FROM customer_flags
