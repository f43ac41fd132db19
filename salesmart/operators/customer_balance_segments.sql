SELECT customer_key, account_balance,
       CASE WHEN account_balance < 0 THEN 'Bad Debt' WHEN account_balance < 2500 THEN 'Low'
            WHEN account_balance < 7500 THEN 'Medium' ELSE 'High' END AS customer_balance_segment
FROM dim_customers
