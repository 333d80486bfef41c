WITH votes AS (
    SELECT source_game_id, game_key, count(*) AS n,
           game_key IS NOT NULL AND row_number() OVER (game ORDER BY game_key IS NULL, n DESC, game_key) = 1 AS wins,
           game_key IS NOT NULL AND rank() OVER (game ORDER BY game_key IS NULL, n DESC) = 1 AS leads
    FROM charting_store
    GROUP BY source_game_id, game_key
    WINDOW game AS (PARTITION BY source_game_id)
)
SELECT source_game_id, max(v.game_key) FILTER (wins) AS game_key,
       sum(if(wins, n, 0))::BIGINT AS n_agree,
       sum(if(NOT wins AND v.game_key IS NOT NULL, n, 0))::BIGINT AS n_disagree,
       sum(if(v.game_key IS NULL, n, 0))::BIGINT AS n_missing,
       count(*) FILTER (leads) > 1 AS tied
FROM votes v
GROUP BY source_game_id
