SELECT * FROM fct_orders
