-- uses: delivered_rows
-- The link of each participation row, with the columns of the official log where it is linked.
WITH charted AS (
    SELECT raw_row, p.season, gameid, pid, playid AS play_id, game_key AS stored_key, n_pass_rushers
    FROM delivered_rows p LEFT JOIN charting_store ON pid = source_play_id
),
usual AS (
    SELECT season, gameid, stored_key AS usual_key
    FROM charted
    WHERE stored_key IS NOT NULL
    GROUP BY season, gameid, stored_key
    QUALIFY row_number() OVER (PARTITION BY season, gameid ORDER BY count(*) DESC, stored_key) = 1
),
keyed AS (
    SELECT c.*, coalesce(stored_key, usual_key) AS game_key, stored_key IS NULL AND usual_key IS NOT NULL AS key_filled
    FROM charted c LEFT JOIN usual u ON u.season = c.season AND u.gameid IS NOT DISTINCT FROM c.gameid
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY season, game_key, play_id) AS n_link_rows,
           (SELECT count(*) FROM play_by_play l
            WHERE l.season = k.season AND l.game_id = k.game_key AND l.play_id = k.play_id) AS n_log_rows
    FROM keyed k
)
SELECT c.*,
       CASE n_link_rows * n_log_rows WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS link_state,
       old_game_id, coalesce(posteam, '') AS possession_team, defteam, play_type, yards_gained
FROM counted c
LEFT JOIN play_by_play l
    ON l.season = c.season AND l.game_id = c.game_key AND l.play_id = c.play_id AND n_link_rows * n_log_rows = 1
