SELECT * FROM stg_line_items
