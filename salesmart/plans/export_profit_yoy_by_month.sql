, rev AS (SELECT CAST(date_trunc('month', f.order_time) AS DATE) AS m, dc.region, dc.nation, dc.market_segment AS seg,
                 sum(f.gross_item_sales_amount) AS r
          FROM fct_orders f LEFT JOIN dim_customers dc ON f.customer_key = dc.customer_key
          WHERE f.order_time IS NOT NULL GROUP BY 1, 2, 3, 4),
  exp AS (SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS m, dc.region, dc.nation, dc.market_segment AS seg,
                 sum(f.supplier_cost) AS e
          FROM fct_order_items f LEFT JOIN dim_customers dc ON f.customer_key = dc.customer_key GROUP BY 1, 2, 3, 4),
  profit AS (SELECT coalesce(rev.m, exp.m) AS m, coalesce(rev.region, exp.region) AS region,
                    coalesce(rev.nation, exp.nation) AS nation, coalesce(rev.seg, exp.seg) AS seg, rev.r - exp.e AS p
             FROM rev FULL OUTER JOIN exp
               ON rev.m = exp.m AND rev.region IS NOT DISTINCT FROM exp.region
              AND rev.nation IS NOT DISTINCT FROM exp.nation AND rev.seg IS NOT DISTINCT FROM exp.seg),
  keys AS (SELECT m, region, nation, seg FROM profit
           UNION SELECT CAST(m + INTERVAL 12 MONTH AS DATE), region, nation, seg FROM profit)
SELECT k.m AS metric_time__month, k.region AS customer__customer_region, k.nation AS customer__customer_nation,
       k.seg AS customer__customer_market_segment,
       CAST(cur.p - pri.p AS DECIMAL(37,2)) AS total_profit_yoy_difference,
       CASE WHEN pri.p = 0 THEN NULL ELSE CAST(cur.p - pri.p AS DOUBLE) / CAST(pri.p AS DOUBLE) * 100 END
           AS total_profit_yoy_pct_change
FROM keys k
LEFT JOIN profit cur ON cur.m = k.m AND cur.region IS NOT DISTINCT FROM k.region
     AND cur.nation IS NOT DISTINCT FROM k.nation AND cur.seg IS NOT DISTINCT FROM k.seg
LEFT JOIN profit pri ON pri.m = CAST(k.m - INTERVAL 12 MONTH AS DATE) AND pri.region IS NOT DISTINCT FROM k.region
     AND pri.nation IS NOT DISTINCT FROM k.nation AND pri.seg IS NOT DISTINCT FROM k.seg
