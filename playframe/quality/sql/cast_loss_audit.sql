WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (gid, game_id, pid, play_id, hash, qb_pos, read) FROM charting_raw)
    ON COLUMNS(*) INTO NAME source_field VALUE raw_value
),
converted AS (
    SELECT *,
           CASE
               WHEN raw_value = 'true' THEN 1
               WHEN raw_value = 'false' THEN 0
               WHEN regexp_full_match(raw_value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                   THEN TRY_CAST(trunc(TRY_CAST(raw_value AS DOUBLE)) AS INT)
           END AS as_integer
    FROM cells
    WHERE raw_value <> ''
)
SELECT *, count(*) AS n_rows
FROM converted
WHERE CASE
    WHEN source_field IN ('year', 'week', 'back', 'box', 'blz', 'pru')
        THEN raw_value IS DISTINCT FROM as_integer::VARCHAR
    ELSE raw_value NOT IN ('0', '1')
END
GROUP BY ALL
