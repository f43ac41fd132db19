-- The models stated in DuckDB SQL over the raw tables, as an independent check of
-- the Spark code.  Query files append a final SELECT to this WITH list.
-- Decimal division is done on integer hundredths because DuckDB divides decimals as doubles.
WITH
stg_customers AS (
    SELECT c_custkey AS customer_key, c_name AS name, c_address AS address,
           c_nationkey AS nation_key, c_phone AS phone_number,
           CAST(c_acctbal AS DECIMAL(15,2)) AS account_balance,
           c_mktsegment AS market_segment, c_comment AS comment
    FROM buyer_accounts),
stg_line_items AS (
    SELECT md5(CAST(l_orderkey AS VARCHAR) || '-' || CAST(l_linenumber AS VARCHAR)) AS order_item_key,
           l_orderkey AS order_key, l_partkey AS part_key, l_suppkey AS supplier_key,
           l_linenumber AS line_number,
           CAST(l_quantity AS DECIMAL(15,2)) AS quantity,
           CAST(l_extendedprice AS DECIMAL(15,2)) AS extended_price,
           CAST(l_discount AS DECIMAL(15,2)) AS discount_percentage,
           CAST(l_tax AS DECIMAL(15,2)) AS tax_rate,
           CASE WHEN l_returnflag = 'R' THEN 'returned'
                WHEN l_returnflag = 'A' THEN 'accepted'
                ELSE 'unknown' END AS return_flag,
           coalesce(l_returnflag, '') <> 'A' AS is_return,
           CASE WHEN l_linestatus = 'P' THEN 'returned'
                WHEN l_linestatus = 'F' THEN 'billed'
                WHEN l_linestatus = 'O' THEN 'shipped' END AS status_code,
           CAST(l_shipdate AS DATE) AS ship_date, CAST(l_commitdate AS DATE) AS commit_date,
           CAST(l_receiptdate AS DATE) AS receipt_date, l_shipinstruct AS ship_instructions,
           l_shipmode AS ship_mode, l_comment AS comment
    FROM order_lines),
stg_nations AS (
    SELECT n_nationkey AS nation_key, n_name AS name, n_regionkey AS region_key, n_comment AS comment
    FROM geo_nations),
stg_orders AS (
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
           CAST(o_totalprice AS DECIMAL(15,2)) AS total_price, CAST(o_orderdate AS DATE) AS order_date,
           CAST(o_ordertime AS TIMESTAMP) AS order_time, o_orderpriority AS priority_code,
           o_clerk AS clerk_name, o_shippriority AS ship_priority, o_comment AS comment
    FROM order_headers),
stg_part_suppliers AS (
    SELECT md5(CAST(ps_partkey AS VARCHAR) || '-' || CAST(ps_suppkey AS VARCHAR)) AS part_supplier_key,
           ps_partkey AS part_key, ps_suppkey AS supplier_key, ps_availqty AS available_quantity,
           CAST(ps_supplycost AS DECIMAL(15,2)) AS cost, ps_comment AS comment
    FROM supply_offers),
stg_parts AS (
    SELECT p_partkey AS part_key, p_name AS name, p_mfgr AS manufacturer, p_brand AS brand,
           p_type AS type, p_size AS size, p_container AS container,
           CAST(p_retailprice AS DECIMAL(15,2)) AS retail_price, p_comment AS comment
    FROM catalog_parts),
stg_regions AS (
    SELECT r_regionkey AS region_key, r_name AS name, r_comment AS comment FROM geo_regions),
stg_suppliers AS (
    SELECT s_suppkey AS supplier_key, s_name AS supplier_name, s_address AS supplier_address,
           s_nationkey AS nation_key, s_phone AS phone_number,
           CAST(s_acctbal AS DECIMAL(15,2)) AS account_balance, s_comment AS comment
    FROM supplier_firms),
joined_lines AS (
    SELECT l.order_item_key, l.order_key, o.customer_key, l.part_key, l.supplier_key, o.order_date,
           o.status_code AS order_status_code, l.is_return, l.line_number,
           l.status_code AS order_item_status_code, l.ship_date, l.commit_date, l.receipt_date,
           l.ship_mode, l.extended_price, l.quantity, l.discount_percentage, l.tax_rate,
           CAST(round(l.extended_price * 100) AS BIGINT) AS p_cents,
           CAST(round(l.quantity * 100) AS BIGINT) AS q_cents
    FROM stg_line_items l JOIN stg_orders o ON l.order_key = o.order_key),
priced_1 AS (
    SELECT *,
           CASE WHEN q_cents = 0 THEN NULL
                ELSE CAST(CAST(sign(p_cents) * sign(q_cents)
                               * ((2000 * abs(p_cents) + abs(q_cents)) // (2 * abs(q_cents)))
                               AS DECIMAL(18,0)) * 0.001 AS DECIMAL(16,3)) END AS base_price,
           extended_price AS gross_item_sales_amount,
           CAST(extended_price * (1 - discount_percentage) AS DECIMAL(16,3)) AS discounted_item_sales_amount,
           CAST(-extended_price * discount_percentage AS DECIMAL(16,3)) AS item_discount_amount
    FROM joined_lines),
priced_2 AS (
    SELECT *,
           CAST(base_price * (1 - discount_percentage) AS DECIMAL(16,3)) AS discounted_price,
           CAST((gross_item_sales_amount + item_discount_amount) * tax_rate AS DECIMAL(16,3)) AS item_tax_amount
    FROM priced_1),
order_items AS (
    SELECT order_item_key, order_key, customer_key, part_key, supplier_key, order_date,
           order_status_code, is_return, line_number, order_item_status_code, ship_date,
           commit_date, receipt_date, ship_mode, extended_price, quantity, base_price,
           discount_percentage, discounted_price, gross_item_sales_amount,
           discounted_item_sales_amount, item_discount_amount, tax_rate, item_tax_amount,
           CAST(gross_item_sales_amount + item_discount_amount + item_tax_amount AS DECIMAL(16,3))
               AS net_item_sales_amount
    FROM priced_2),
part_suppliers AS (
    SELECT ps.part_supplier_key, ps.part_key, p.name AS part_name, p.manufacturer, p.brand,
           p.type AS part_type, p.size AS part_size, p.container, p.retail_price,
           ps.supplier_key, s.supplier_name, s.supplier_address, s.phone_number,
           s.account_balance, s.nation_key, ps.available_quantity, ps.cost
    FROM stg_part_suppliers ps
    JOIN stg_parts p ON ps.part_key = p.part_key
    JOIN stg_suppliers s ON ps.supplier_key = s.supplier_key),
lifetime AS (
    SELECT c.customer_key, CAST(sum(o.total_price) AS DECIMAL(25,2)) AS lifetime_value
    FROM stg_customers c JOIN stg_orders o ON c.customer_key = o.customer_key
    GROUP BY c.customer_key),
customer_flags AS (
    SELECT customer_key, coalesce(lifetime_value, 0) AS lifetime_value,
           CASE WHEN coalesce(lifetime_value, 0) > 3000000 THEN 'Y' ELSE 'N' END AS is_high_value,
           CASE WHEN coalesce(lifetime_value, 0) BETWEEN 1000000 AND 2999999 THEN 'Y' ELSE 'N' END AS is_mid_value,
           CASE WHEN coalesce(lifetime_value, 0) BETWEEN 0 AND 999999 THEN 'Y' ELSE 'N' END AS is_low_value
    FROM lifetime),
customer_tier AS (
    SELECT customer_key, lifetime_value,
           CASE WHEN lifetime_value <= 200000 THEN 'tier1'
                WHEN lifetime_value > 2000000 THEN 'tier2'
                WHEN lifetime_value BETWEEN 1000000 AND 1999999 THEN 'tier3'
                WHEN lifetime_value BETWEEN 0 AND 999999 THEN 'tier4' END AS tier_name
    FROM lifetime),
nation_region AS (
    SELECT n.nation_key, n.name AS nation, r.name AS region
    FROM stg_nations n JOIN stg_regions r ON n.region_key = r.region_key),
dim_customers AS (
    SELECT c.customer_key, nr.region, c.name, c.address, nr.nation, c.phone_number,
           CAST(round(c.account_balance, 0) AS DECIMAL(38,0)) AS account_balance,
           c.market_segment, CAST(round(f.lifetime_value, 0) AS BIGINT) AS lifetime_value,
           f.is_high_value, f.is_mid_value, f.is_low_value
    FROM stg_customers c
    JOIN nation_region nr ON c.nation_key = nr.nation_key
    LEFT JOIN customer_flags f ON c.customer_key = f.customer_key),
dim_parts AS (
    SELECT part_key, manufacturer, name, brand, type, size, container, retail_price FROM stg_parts),
dim_suppliers AS (
    SELECT s.supplier_key, s.supplier_name, s.supplier_address, nr.nation, nr.region,
           s.phone_number, s.account_balance
    FROM stg_suppliers s JOIN nation_region nr ON s.nation_key = nr.nation_key),
fct_order_items AS (
    SELECT oi.order_item_key, oi.order_key, oi.order_date, oi.customer_key, oi.part_key,
           oi.supplier_key, oi.order_item_status_code, oi.is_return, oi.line_number, oi.ship_date,
           oi.commit_date, oi.receipt_date, oi.ship_mode, ps.cost AS supplier_cost, oi.base_price,
           oi.discount_percentage, oi.discounted_price, oi.tax_rate, ps.nation_key,
           1 AS order_item_count, oi.quantity, oi.gross_item_sales_amount,
           oi.discounted_item_sales_amount, oi.item_discount_amount, oi.item_tax_amount,
           oi.net_item_sales_amount
    FROM order_items oi
    JOIN part_suppliers ps ON oi.part_key = ps.part_key AND oi.supplier_key = ps.supplier_key),
order_totals AS (
    SELECT order_key, CAST(count_if(is_return) AS BIGINT) AS return_count,
           CAST(sum(gross_item_sales_amount) AS DECIMAL(25,2)) AS gross_item_sales_amount,
           CAST(sum(item_discount_amount) AS DECIMAL(26,3)) AS item_discount_amount,
           CAST(sum(item_tax_amount) AS DECIMAL(26,3)) AS item_tax_amount,
           CAST(sum(net_item_sales_amount) AS DECIMAL(26,3)) AS net_item_sales_amount
    FROM order_items GROUP BY order_key),
fct_orders AS (
    SELECT o.order_key, o.order_date, o.order_time,
           CAST(date_trunc('month', o.order_time) AS TIMESTAMP) AS order_month,
           o.customer_key, o.status_code, o.priority_code, o.clerk_name, o.ship_priority,
           1 AS order_count, t.return_count, t.gross_item_sales_amount, t.item_discount_amount,
           t.item_tax_amount, t.net_item_sales_amount
    FROM stg_orders o JOIN order_totals t ON o.order_key = t.order_key)
