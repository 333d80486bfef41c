WITH stored AS (SELECT row_number() OVER () AS place, * FROM (DESCRIBE charting_store)),
raw AS (SELECT row_number() OVER () AS place, * FROM (DESCRIBE charting_raw)),
sheet AS (
    SELECT replace(source_name, chr(10), '') AS name, replace(source_description, chr(10), '') AS text
    FROM field_docs
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY sheet_row) = 1
)
SELECT stored.column_name AS field_name,
       CASE
           WHEN stored.column_type IN ('INTEGER', 'BIGINT') THEN 'numeric'
           WHEN stored.column_type = 'VARCHAR' THEN 'character'
           WHEN stored.column_type = 'BOOLEAN' THEN 'logical'
           ELSE 'POSIXct'
       END AS field_type,
       coalesce(raw.column_name, stored.column_name) AS source_field_name,
       place::INT AS field_order,
       coalesce(sheet.text, patch.description) AS description
FROM stored
LEFT JOIN raw USING (place)
LEFT JOIN sheet ON sheet.name = coalesce(raw.column_name, stored.column_name)
LEFT JOIN field_patches patch ON patch.field_name = stored.column_name
