SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(CASE WHEN ship_mode = 'AIR' THEN gross_item_sales_amount END) AS DECIMAL(25,2)) AS air,
       CAST(sum(CASE WHEN ship_mode = 'REG AIR' THEN gross_item_sales_amount END) AS DECIMAL(25,2)) AS reg_air,
       CAST(sum(CASE WHEN ship_mode = 'FOB' THEN gross_item_sales_amount END) AS DECIMAL(25,2)) AS fob,
       CAST(sum(CASE WHEN ship_mode = 'RAIL' THEN gross_item_sales_amount END) AS DECIMAL(25,2)) AS rail,
       CAST(sum(CASE WHEN ship_mode = 'MAIL' THEN gross_item_sales_amount END) AS DECIMAL(25,2)) AS mail,
       CAST(sum(CASE WHEN ship_mode = 'SHIP' THEN gross_item_sales_amount END) AS DECIMAL(25,2)) AS ship,
       CAST(sum(CASE WHEN ship_mode = 'TRUCK' THEN gross_item_sales_amount END) AS DECIMAL(25,2)) AS truck
FROM fct_order_items GROUP BY 1 ORDER BY 1
