-- uses: sided_slots
WITH counts AS (
    SELECT season, game_key, play_id,
           (count(*) FILTER (side = 'offense'))::INT AS n_offense,
           (count(*) FILTER (side = 'defense'))::INT AS n_defense,
           (count(*) FILTER (team IS NULL))::INT AS n_no_team,
           (count(nullif(player_id, '')) - count(DISTINCT nullif(player_id, '')))::INT AS n_repeated
    FROM sided_slots
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN n_offense > 11 OR n_defense > 11 THEN 'too_many'
           WHEN n_repeated > 0 THEN 'repeated_player'
           WHEN n_no_team > 0 THEN 'no_team'
           WHEN n_offense < 11 OR n_defense < 11 THEN 'too_few'
       END AS problem
FROM counts
WHERE problem IS NOT NULL
