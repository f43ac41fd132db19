WITH known AS (
    SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month,
           CAST(date_trunc('month', greatest(o.loaded_at, l.loaded_at)) AS DATE) AS load_month,
           CAST(l_extendedprice AS DECIMAL(15,2)) AS price
    FROM order_lines l JOIN order_headers o ON l_orderkey = o_orderkey),
  cells AS (SELECT DISTINCT order_month, load_month FROM known)
SELECT c.order_month, c.load_month,
       CAST(sum(price) FILTER (k.load_month = c.load_month) AS DECIMAL(35,2)) AS arrived_revenue,
       CAST(sum(price) FILTER (k.load_month <= c.load_month) AS DECIMAL(35,2)) AS known_revenue,
       CAST(sum(price) FILTER (k.load_month <= c.load_month) AS DOUBLE) / nullif(CAST(sum(price) AS DOUBLE), 0) AS known_share
FROM cells c JOIN known k ON k.order_month = c.order_month
GROUP BY 1, 2
