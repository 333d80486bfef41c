-- uses: charting_ingest, data_dictionary
WITH fetches AS (
    SELECT source_play_id, date_pulled, response_id,
           COLUMNS(* EXCLUDE (source_play_id, date_pulled, response_id, record_no))::VARCHAR
    FROM charting_ingest
    QUALIFY record_no = max(record_no) OVER (PARTITION BY response_id, source_play_id)
),
cells AS (
    SELECT *, row_number() OVER history AS fetch_no, value IS DISTINCT FROM lag(value) OVER history AS differs
    FROM fetches
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (source_play_id, date_pulled, response_id))))
    WHERE source_play_id IS NOT NULL
    WINDOW history AS (PARTITION BY source_play_id, field_name ORDER BY date_pulled, response_id)
),
changes AS (
    SELECT source_play_id, fetch_no, date_pulled,
           string_agg(field_name, ',' ORDER BY field_order) FILTER (differs AND fetch_no > 1) AS fields
    FROM cells JOIN data_dictionary USING (field_name)
    GROUP BY ALL
),
numbered AS (
    SELECT *, 1 + (count(fields) OVER (PARTITION BY source_play_id ORDER BY fetch_no))::INT AS version_no FROM changes
)
SELECT source_play_id, version_no, min(date_pulled) AS valid_from,
       lead(min(date_pulled)) OVER (PARTITION BY source_play_id ORDER BY version_no) AS valid_to,
       count(*) AS n_fetches, max(fields) AS changed_fields
FROM numbered
GROUP BY source_play_id, version_no
