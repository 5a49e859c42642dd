SELECT export_row_id, judge, run_name, source_column, passed FROM exported_cells
WHERE passed IS NOT NULL
