SELECT log_offset, db_name, table_name, payload FROM routed WHERE profile = 'main'
