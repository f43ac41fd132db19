, expense AS (
    SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS m, ds.region,
           CAST(sum(f.supplier_cost) AS DECIMAL(25,2)) AS e
    FROM fct_order_items f LEFT JOIN dim_suppliers ds ON f.supplier_key = ds.supplier_key
    GROUP BY 1, 2),
  keys AS (SELECT m, region FROM expense UNION SELECT CAST(m + INTERVAL 12 MONTH AS DATE), region FROM expense)
SELECT k.m AS metric_time__month, k.region AS supplier__supplier_region,
       cur.e - pri.e AS total_expense_yoy_difference,
       CASE WHEN pri.e = 0 THEN NULL ELSE CAST(cur.e - pri.e AS DOUBLE) / CAST(pri.e AS DOUBLE) * 100 END
           AS total_expense_yoy_pct_change
FROM keys k
LEFT JOIN expense cur ON cur.m = k.m AND cur.region IS NOT DISTINCT FROM k.region
LEFT JOIN expense pri ON pri.m = CAST(k.m - INTERVAL 12 MONTH AS DATE) AND pri.region IS NOT DISTINCT FROM k.region
