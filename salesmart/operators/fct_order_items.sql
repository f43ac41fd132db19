SELECT * FROM fct_order_items
