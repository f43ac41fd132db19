SELECT * FROM part_suppliers
