SELECT * FROM stg_suppliers
