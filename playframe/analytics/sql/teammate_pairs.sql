-- uses: lineups
WITH snaps AS (
    SELECT *, count(*) OVER (PARTITION BY season, team, id) AS n_own
    FROM (SELECT season, gameid, playid, team, unnest(ids) AS id FROM lineups)
)
SELECT season, team, a.id AS player_a, b.id AS player_b, count(*) AS n_together, count(DISTINCT gameid) AS n_games,
       count(*) / (max(a.n_own) + max(b.n_own) - count(*)) AS overlap
FROM snaps a JOIN snaps b USING (season, gameid, playid, team)
WHERE a.id < b.id
GROUP BY ALL
