-- uses: data_dictionary
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM charting_store) ON COLUMNS(*) INTO NAME field_name VALUE value
),
fields AS (SELECT field_name, field_type, (SELECT count(*) FROM charting_store) AS n_rows FROM data_dictionary)
SELECT field_name, field_type, n_rows,
       n_rows - count(value) AS n_null,
       count(value) / nullif(n_rows, 0) AS complete_rate,
       count(DISTINCT value) AS n_distinct,
       min(TRY_CAST(value AS BIGINT)) FILTER (field_type = 'numeric') AS min_value,
       max(TRY_CAST(value AS BIGINT)) FILTER (field_type = 'numeric') AS max_value,
       avg((value = 'true')::INT) FILTER (field_type = 'logical') AS true_rate
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name, field_type, n_rows
