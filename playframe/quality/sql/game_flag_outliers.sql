-- uses: stored_flags
WITH games AS (
    SELECT season, source_game_id, flag, count(*) AS n_known, count(*) FILTER (value) AS n_true
    FROM stored_flags
    WHERE season IS NOT NULL AND source_game_id IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
),
rated AS (
    SELECT *, sum(n_true) OVER whole / sum(n_known) OVER whole AS season_rate
    FROM games
    WINDOW whole AS (PARTITION BY season, flag)
)
SELECT *, (n_true - n_known * season_rate) / sqrt(n_known * season_rate * (1 - season_rate)) AS z_score
FROM rated
WHERE season_rate NOT IN (0, 1) AND abs(z_score) >= 3
