-- uses: response_records
-- Raw listings, from the table and from responses, in typed form.
WITH raw AS (
    SELECT NULL::BIGINT AS response_id, NULL::INT AS record_no, NULL::TIMESTAMPTZ AS fetched_at, *
    FROM schedule_raw
    UNION ALL
    SELECT response_id, record_no, fetched_at,
           TRY_CAST(regexp_extract((record -> 'gid')::VARCHAR, '^-?\d+$') AS BIGINT),
           TRY_CAST(regexp_extract((record -> 'seas')::VARCHAR, '^-?\d+$') AS INT),
           TRY_CAST(regexp_extract((record -> 'wk')::VARCHAR, '^-?\d+$') AS INT),
           record ->> 'day', record ->> 'date', record ->> 'v', record ->> 'h',
           record ->> 'stad', record ->> 'surf', record ->> 'updated'
    FROM response_records
    WHERE endpoint = 'schedule'
),
codes(old, new) AS (
    VALUES ('JAC', 'JAX'), ('STL', 'LA'), ('SL', 'LA'), ('LAR', 'LA'), ('ARZ', 'ARI'),
           ('BLT', 'BAL'), ('CLV', 'CLE'), ('HST', 'HOU'), ('SD', 'LAC'), ('OAK', 'LV')
)
SELECT seas || '_' || printf('%02d', wk) || '_' || coalesce(away.new, v) || '_' || coalesce(home.new, h) AS game_key,
       gid AS source_game_id, seas AS season, wk AS week,
       day AS weekday, date AS gameday, stad AS stadium, surf AS surface,
       CASE WHEN regexp_full_match(updated, '\d\d?[/-]\d\d?[/-](\d\d)?\d\d \d\d?:\d\d:\d\d( [AP]M)?') THEN
           try_strptime(
               regexp_replace(replace(updated, '-', '/'), '/(\d\d) ', '/20\1 '),
               ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %I:%M:%S %p']
           ) AT TIME ZONE 'UTC'
       END AS updated,
       response_id, record_no, fetched_at
FROM raw
LEFT JOIN codes away ON away.old = v
LEFT JOIN codes home ON home.old = h
