SELECT CAST(date_trunc('year', f.order_time) AS DATE) AS metric_time__year,
       CASE GROUPING_ID(d.region, d.nation, d.market_segment)
            WHEN 7 THEN 'total' WHEN 3 THEN 'region' WHEN 1 THEN 'nation'
            WHEN 6 THEN 'segment' WHEN 2 THEN 'region_segment' WHEN 0 THEN 'nation_segment' END AS level,
       d.region AS customer__customer_region, d.nation AS customer__customer_nation,
       d.market_segment AS customer__customer_market_segment,
       CAST(sum(f.gross_item_sales_amount) AS DECIMAL(35,2)) AS total_revenue,
       count(DISTINCT f.customer_key) AS total_customers,
       CAST(sum(f.gross_item_sales_amount) AS DOUBLE) / nullif(count(DISTINCT f.customer_key), 0) AS average_revenue_per_customer
FROM fct_orders f LEFT JOIN dim_customers d ON f.customer_key = d.customer_key
GROUP BY GROUPING SETS ((1), (1, d.region), (1, d.region, d.nation), (1, d.market_segment),
                        (1, d.region, d.market_segment), (1, d.region, d.nation, d.market_segment))
