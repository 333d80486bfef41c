-- uses: lineups
WITH paired AS (
    SELECT *, lag(playid) OVER plays AS previous_playid, lag(ids) OVER plays AS previous_ids
    FROM lineups
    WINDOW plays AS (PARTITION BY season, gameid, team ORDER BY playid)
),
changes AS (
    SELECT *, [id FOR id IN ids IF id NOT IN previous_ids] AS came_on,
           [id FOR id IN previous_ids IF id NOT IN ids] AS went_off
    FROM paired
    WHERE ids <> previous_ids
)
SELECT season, gameid, team, playid, previous_playid, len(came_on)::INT AS n_in, len(went_off)::INT AS n_out,
       coalesce(array_to_string(came_on, ';'), '') AS players_in,
       coalesce(array_to_string(went_off, ';'), '') AS players_out
FROM changes
