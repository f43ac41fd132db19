SELECT * FROM stg_parts
