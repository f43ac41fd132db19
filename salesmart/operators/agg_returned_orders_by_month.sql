SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(count_if(is_return) AS BIGINT) AS returned_orders,
       CASE WHEN count(order_item_key) = 0 THEN NULL
            ELSE CAST(count_if(is_return) AS DOUBLE) / CAST(count(order_item_key) AS DOUBLE) END AS return_rate,
       CAST(count(*) AS BIGINT) AS row_count
FROM fct_order_items GROUP BY 1 ORDER BY 1 DESC
