-- uses: response_records
-- Raw plays, from the table and from responses, in typed form.
WITH raw AS (
    SELECT NULL::BIGINT AS response_id, NULL::INT AS record_no,
           TIMESTAMPTZ '2026-03-01 00:00:00+00' AS date_pulled, to_json(charting_raw) AS record
    FROM charting_raw
    UNION ALL
    SELECT response_id, record_no, fetched_at, record FROM response_records WHERE endpoint = 'charting'
),
numbers AS (
    SELECT *, list_transform(
        record ->> ['gid', 'pid', 'play_id', 'year', 'week', 'back', 'box', 'blz', 'pru',
                    'nh', 'mot', 'pap', 'scre', 'rpo', 'trick', 'oop', 'intw', 'qbta',
                    'cball', 'cnb', 'crr', 'drp', 'sneak', 'qbsk'],
        lambda text: CASE
            WHEN text = 'true' THEN 1
            WHEN text = 'false' THEN 0
            WHEN regexp_full_match(text, '\s*[+-]?\d+\s*') THEN TRY_CAST(text AS BIGINT)
            WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS BIGINT)
        END
    ) AS wide
    FROM raw
)
SELECT response_id, record_no,
       wide[1] AS source_game_id, nullif(record ->> 'game_id', '') AS game_key, n[4] AS season, n[5] AS week,
       wide[2] AS source_play_id, wide[3] AS play_id,
       nullif(record ->> 'hash', '') AS starting_hash, nullif(record ->> 'qb_pos', '') AS qb_location,
       n[6] AS n_offense_backfield, n[7] AS n_defense_box,
       n[10] <> 0 AS is_no_huddle, n[11] <> 0 AS is_motion, n[12] <> 0 AS is_play_action,
       n[13] <> 0 AS is_screen_pass, n[14] <> 0 AS is_rpo, n[15] <> 0 AS is_trick_play,
       n[16] <> 0 AS is_qb_out_of_pocket, n[17] <> 0 AS is_interception_worthy, n[18] <> 0 AS is_throw_away,
       nullif(record ->> 'read', '') AS read_thrown,
       n[19] <> 0 AS is_catchable_ball, n[20] <> 0 AS is_contested_ball, n[21] <> 0 AS is_created_reception,
       n[22] <> 0 AS is_drop, n[23] <> 0 AS is_qb_sneak,
       n[8] AS n_blitzers, n[9] AS n_pass_rushers, n[24] <> 0 AS is_qb_fault_sack,
       date_pulled
FROM (SELECT *, TRY_CAST(wide AS INT[]) AS n FROM numbers)
