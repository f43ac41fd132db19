WITH newest AS (SELECT CAST(max(loaded_at) AS TIMESTAMP) AS max_loaded_at FROM order_lines)
SELECT 'order_lines' AS table_name, max_loaded_at,
       CAST(epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(max_loaded_at) AS DOUBLE) / 3600000000.0 AS age_hours,
       CASE WHEN max_loaded_at IS NULL
              OR CAST(epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(max_loaded_at) AS DOUBLE) / 3600000000.0 > 12
            THEN 'warn' ELSE 'pass' END AS status
FROM newest
