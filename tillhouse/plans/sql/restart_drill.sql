select 'raw' as layer, table_name, row_count from run_extraction
union all select 'staging', table_name, row_count from run_staging
union all select 'star', table_name, row_count from run_star
