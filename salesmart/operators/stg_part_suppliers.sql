SELECT * FROM stg_part_suppliers
