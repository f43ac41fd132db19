WITH x AS (SELECT 1)
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, CAST(l_quantity AS DECIMAL(15,2)) AS l_quantity,
       CAST(l_extendedprice AS DECIMAL(15,2)) AS l_extendedprice, CAST(l_discount AS DECIMAL(15,2)) AS l_discount,
       CAST(l_tax AS DECIMAL(15,2)) AS l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate,
       l_receiptdate, l_shipinstruct, l_shipmode, l_comment, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM order_lines
