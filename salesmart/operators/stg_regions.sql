SELECT * FROM stg_regions
