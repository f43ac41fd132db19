SELECT * FROM dim_suppliers
