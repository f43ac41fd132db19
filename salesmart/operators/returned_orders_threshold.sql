, monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CASE WHEN count(order_item_key) = 0 THEN NULL
                ELSE CAST(count_if(is_return) AS DOUBLE) / CAST(count(order_item_key) AS DOUBLE) END AS return_rate
    FROM fct_order_items GROUP BY 1)
SELECT order_month, return_rate FROM monthly
WHERE order_month = (SELECT max(order_month) FROM monthly) AND return_rate > 0.5
