-- One row per declared data test: its violation count and grade.
, returns_by_month AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CASE WHEN count(order_item_key) = 0 THEN NULL
                ELSE CAST(count_if(is_return) AS DOUBLE) / CAST(count(order_item_key) AS DOUBLE) END AS return_rate
    FROM fct_order_items GROUP BY 1),
  monthly_gross_revenue AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fct_order_items GROUP BY 1),
  agg_returned_orders_by_month AS (SELECT * FROM returns_by_month),
  counts AS (
SELECT 'buyer_accounts' AS table_name, 'c_custkey' AS column_name, 'unique' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT c_custkey FROM buyer_accounts WHERE c_custkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'buyer_accounts' AS table_name, 'c_custkey' AS column_name, 'not_null' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM buyer_accounts WHERE c_custkey IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'geo_nations' AS table_name, 'n_nationkey' AS column_name, 'unique' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT n_nationkey FROM geo_nations WHERE n_nationkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'geo_nations' AS table_name, 'n_nationkey' AS column_name, 'not_null' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM geo_nations WHERE n_nationkey IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'geo_nations' AS table_name, 'n_regionkey' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM geo_nations c WHERE c.n_regionkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geo_regions WHERE geo_regions.r_regionkey = c.n_regionkey)) AS BIGINT) AS failures
    UNION ALL SELECT 'catalog_parts' AS table_name, 'p_partkey' AS column_name, 'unique' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT p_partkey FROM catalog_parts WHERE p_partkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'catalog_parts' AS table_name, 'p_partkey' AS column_name, 'not_null' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM catalog_parts WHERE p_partkey IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'supply_offers' AS table_name, 'ps_partkey' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM supply_offers c WHERE c.ps_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_parts WHERE catalog_parts.p_partkey = c.ps_partkey)) AS BIGINT) AS failures
    UNION ALL SELECT 'supply_offers' AS table_name, 'ps_suppkey' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM supply_offers c WHERE c.ps_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM supplier_firms WHERE supplier_firms.s_suppkey = c.ps_suppkey)) AS BIGINT) AS failures
    UNION ALL SELECT 'geo_regions' AS table_name, 'r_regionkey' AS column_name, 'unique' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT r_regionkey FROM geo_regions WHERE r_regionkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'geo_regions' AS table_name, 'r_regionkey' AS column_name, 'not_null' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM geo_regions WHERE r_regionkey IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'supplier_firms' AS table_name, 's_suppkey' AS column_name, 'unique' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM (SELECT s_suppkey FROM supplier_firms WHERE s_suppkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'supplier_firms' AS table_name, 's_suppkey' AS column_name, 'not_null' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM supplier_firms WHERE s_suppkey IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'supplier_firms' AS table_name, 's_nationkey' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM supplier_firms c WHERE c.s_nationkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geo_nations WHERE geo_nations.n_nationkey = c.s_nationkey)) AS BIGINT) AS failures
    UNION ALL SELECT 'order_headers' AS table_name, 'o_orderkey' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT o_orderkey FROM order_headers WHERE o_orderkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'order_headers' AS table_name, 'o_orderkey' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM order_headers WHERE o_orderkey IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'order_headers' AS table_name, 'o_custkey' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM order_headers c WHERE c.o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyer_accounts WHERE buyer_accounts.c_custkey = c.o_custkey)) AS BIGINT) AS failures
    UNION ALL SELECT 'order_lines' AS table_name, 'l_orderkey' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM order_lines c WHERE c.l_orderkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers WHERE order_headers.o_orderkey = c.l_orderkey)) AS BIGINT) AS failures
    UNION ALL SELECT 'order_lines' AS table_name, 'l_partkey' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM order_lines c WHERE c.l_partkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_parts WHERE catalog_parts.p_partkey = c.l_partkey)) AS BIGINT) AS failures
    UNION ALL SELECT 'order_lines' AS table_name, 'l_suppkey' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM order_lines c WHERE c.l_suppkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM supplier_firms WHERE supplier_firms.s_suppkey = c.l_suppkey)) AS BIGINT) AS failures
    UNION ALL SELECT 'order_lines' AS table_name, 'l_returnflag' AS column_name, 'accepted_values' AS check_name, 'warn' AS severity, CAST((SELECT count(DISTINCT l_returnflag) FROM order_lines WHERE l_returnflag IS NOT NULL AND l_returnflag NOT IN ('R', 'A')) AS BIGINT) AS failures
    UNION ALL SELECT 'order_lines' AS table_name, 'l_linestatus' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, CAST((SELECT count(DISTINCT l_linestatus) FROM order_lines WHERE l_linestatus IS NOT NULL AND l_linestatus NOT IN ('P', 'F', 'O')) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_customers' AS table_name, 'customer_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT customer_key FROM stg_customers WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_customers' AS table_name, 'customer_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM stg_customers WHERE customer_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_line_items' AS table_name, 'order_item_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT order_item_key FROM stg_line_items WHERE order_item_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_line_items' AS table_name, 'order_item_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM stg_line_items WHERE order_item_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_line_items' AS table_name, 'return_flag' AS column_name, 'accepted_values' AS check_name, 'warn' AS severity, CAST((SELECT count(DISTINCT return_flag) FROM stg_line_items WHERE return_flag IS NOT NULL AND return_flag NOT IN ('returned', 'accepted')) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_line_items' AS table_name, 'status_code' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, CAST((SELECT count(DISTINCT status_code) FROM stg_line_items WHERE status_code IS NOT NULL AND status_code NOT IN ('returned', 'billed', 'shipped')) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_nations' AS table_name, 'nation_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT nation_key FROM stg_nations WHERE nation_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_nations' AS table_name, 'nation_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM stg_nations WHERE nation_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, 'order_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT order_key FROM stg_orders WHERE order_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, 'order_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM stg_orders WHERE order_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_part_suppliers' AS table_name, 'part_supplier_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT part_supplier_key FROM stg_part_suppliers WHERE part_supplier_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_part_suppliers' AS table_name, 'part_supplier_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM stg_part_suppliers WHERE part_supplier_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_parts' AS table_name, 'part_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT part_key FROM stg_parts WHERE part_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_parts' AS table_name, 'part_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM stg_parts WHERE part_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_regions' AS table_name, 'region_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT region_key FROM stg_regions WHERE region_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_regions' AS table_name, 'region_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM stg_regions WHERE region_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_suppliers' AS table_name, 'supplier_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT supplier_key FROM stg_suppliers WHERE supplier_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_suppliers' AS table_name, 'supplier_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM stg_suppliers WHERE supplier_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'order_items' AS table_name, 'order_item_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT order_item_key FROM order_items WHERE order_item_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'order_items' AS table_name, 'order_item_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM order_items WHERE order_item_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'part_suppliers' AS table_name, 'part_supplier_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT part_supplier_key FROM part_suppliers WHERE part_supplier_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'part_suppliers' AS table_name, 'part_supplier_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM part_suppliers WHERE part_supplier_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'customer_tier' AS table_name, 'customer_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT customer_key FROM customer_tier WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_customers WHERE customer_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'dim_customers' AS table_name, 'region' AS column_name, 'accepted_values' AS check_name, 'warn' AS severity, CAST((SELECT count(DISTINCT region) FROM dim_customers WHERE region IS NOT NULL AND region NOT IN ('AFRICA', 'MIDDLE EAST', 'ASIA', 'EUROPE', 'AMERICA')) AS BIGINT) AS failures
    UNION ALL SELECT 'dim_parts' AS table_name, 'part_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT part_key FROM dim_parts WHERE part_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'dim_parts' AS table_name, 'part_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_parts WHERE part_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'dim_suppliers' AS table_name, 'supplier_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT supplier_key FROM dim_suppliers WHERE supplier_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'dim_suppliers' AS table_name, 'supplier_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_suppliers WHERE supplier_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'fct_order_items' AS table_name, 'order_item_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT order_item_key FROM fct_order_items WHERE order_item_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'fct_order_items' AS table_name, 'order_item_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_order_items WHERE order_item_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'fct_order_items' AS table_name, 'nation_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_order_items WHERE nation_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'fct_orders' AS table_name, 'order_key' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT order_key FROM fct_orders WHERE order_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'fct_orders' AS table_name, 'order_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_orders WHERE order_key IS NULL) AS BIGINT) AS failures
    UNION ALL SELECT 'fct_orders' AS table_name, 'customer_key' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM fct_orders c WHERE c.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers WHERE dim_customers.customer_key = c.customer_key)) AS BIGINT) AS failures
    UNION ALL SELECT 'monthly_gross_revenue' AS table_name, 'order_month' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT order_month FROM monthly_gross_revenue WHERE order_month IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
    UNION ALL SELECT 'stg_orders' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'assert_positive_order_price' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM stg_orders WHERE total_price < 0) AS BIGINT) AS failures
    UNION ALL SELECT 'agg_returned_orders_by_month' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'returned_orders_threshold' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM returns_by_month WHERE order_month = (SELECT max(order_month) FROM returns_by_month) AND return_rate > 0.5) AS BIGINT) AS failures)
SELECT table_name, column_name, check_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
