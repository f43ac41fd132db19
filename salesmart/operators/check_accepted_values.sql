SELECT return_flag, CAST(count(*) AS BIGINT) AS n_records
FROM stg_line_items WHERE return_flag IS NOT NULL AND return_flag NOT IN ('returned', 'accepted')
GROUP BY return_flag
