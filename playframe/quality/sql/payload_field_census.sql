-- uses: response_records
WITH fields AS (SELECT *, unnest(json_keys(record)) AS field_name FROM response_records),
known AS (
    SELECT 'schedule' AS feed, column_name FROM (DESCRIBE schedule_raw)
    UNION ALL
    SELECT 'charting', column_name FROM (DESCRIBE charting_raw)
)
SELECT endpoint, field_name,
       CASE
           WHEN json_type(record, field_name) = 'VARCHAR' THEN 'string'
           WHEN json_type(record, field_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(json_type(record, field_name))
       END AS json_type,
       count(*) AS n_records, count(DISTINCT response_id) AS n_responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, feed IS NOT NULL AS expected
FROM fields LEFT JOIN known ON feed = endpoint AND column_name = field_name
GROUP BY ALL
