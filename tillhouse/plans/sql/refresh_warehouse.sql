select table_name, row_count, row_count > 0 as is_populated from run_star
