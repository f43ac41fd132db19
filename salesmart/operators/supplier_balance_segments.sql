SELECT supplier_key, account_balance,
       CASE WHEN account_balance < 0 THEN 'Negative Balance' WHEN account_balance < 5000 THEN 'Low'
            WHEN account_balance < 15000 THEN 'Medium' ELSE 'High' END AS supplier_account_balance
FROM dim_suppliers
