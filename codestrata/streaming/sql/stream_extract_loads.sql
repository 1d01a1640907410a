SELECT * FROM restore_warehouse
