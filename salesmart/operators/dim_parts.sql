SELECT * FROM dim_parts
