-- uses: lineups
WITH counts AS (
    SELECT season, team, array_to_string(ids, ';') AS lineup, len(ids)::INT AS n_players, count(*) AS n_plays
    FROM lineups
    GROUP BY season, team, ids
)
SELECT season, team, (row_number() OVER (PARTITION BY season, team ORDER BY n_plays DESC, lineup))::INT AS place,
       lineup, n_players, n_plays, n_plays / sum(n_plays) OVER (PARTITION BY season, team) AS play_share
FROM counts
QUALIFY place <= 5
