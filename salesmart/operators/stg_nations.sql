SELECT * FROM stg_nations
