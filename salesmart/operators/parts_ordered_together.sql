, held AS (SELECT DISTINCT order_key, part_key FROM fct_order_items),
  sizes AS (SELECT part_key, count(*) AS orders FROM held GROUP BY 1),
  pairs AS (SELECT a.part_key, b.part_key AS other_part_key, count(*) AS orders_together
            FROM held a JOIN held b ON a.order_key = b.order_key AND a.part_key < b.part_key GROUP BY 1, 2)
SELECT p.part_key, p.other_part_key, p.orders_together,
       p.orders_together * CAST((SELECT count(DISTINCT order_key) FROM held) AS DOUBLE)
           / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs p JOIN sizes a ON a.part_key = p.part_key JOIN sizes b ON b.part_key = p.other_part_key
