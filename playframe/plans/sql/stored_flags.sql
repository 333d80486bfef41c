SELECT * FROM charting_store UNPIVOT INCLUDE NULLS (value FOR flag IN (COLUMNS('^is_')))
