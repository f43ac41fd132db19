SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS metric_time__month,
       ds.nation AS supplier__supplier_nation,
       CAST(count_if(f.is_return) AS BIGINT) AS returned_lines,
       CAST(count(f.order_item_key) AS BIGINT) AS keyed_lines,
       CASE WHEN count(f.order_item_key) = 0 THEN NULL
            ELSE CAST(count_if(f.is_return) AS DOUBLE) / CAST(count(f.order_item_key) AS DOUBLE) END AS return_rate
FROM fct_order_items f LEFT JOIN dim_suppliers ds ON f.supplier_key = ds.supplier_key
GROUP BY 1, 2
