WITH versions AS (
    SELECT l_orderkey, l_linenumber, l_extendedprice,
           row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY loaded_at DESC, l_extendedprice DESC) AS place
    FROM order_lines)
SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, count(*) AS line_count,
       CAST(sum(l_extendedprice) AS DECIMAL(25,2)) AS corrected_revenue
FROM versions JOIN order_headers ON l_orderkey = o_orderkey
WHERE place = 1 GROUP BY 1
