SELECT CAST(date_trunc('year', f.order_date) AS DATE) AS metric_time__year, f.supplier_key,
       CAST(sum(f.supplier_cost) AS DECIMAL(25,2)) AS total_expense,
       CAST(sum(CASE WHEN f.supplier_cost IS NOT NULL THEN l.lowest END) AS DECIMAL(25,2)) AS lowest_expense,
       CAST(sum(f.supplier_cost) - sum(CASE WHEN f.supplier_cost IS NOT NULL THEN l.lowest END) AS DECIMAL(26,2)) AS possible_saving
FROM fct_order_items f LEFT JOIN (SELECT part_key, min(cost) AS lowest FROM part_suppliers GROUP BY 1) l USING (part_key)
GROUP BY 1, 2
