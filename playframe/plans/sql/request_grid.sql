-- uses: stale_games, fetched_plays
WITH lists AS (SELECT list_distinct(list(season)) AS seasons, list_distinct(list(week)) AS weeks FROM stale_games),
grid AS (SELECT season, unnest(weeks) AS week FROM (SELECT unnest(seasons) AS season, weeks FROM lists))
SELECT season, week, (row_number() OVER (ORDER BY week, season))::INT AS request_no,
       (SELECT count(DISTINCT source_game_id) FROM stale_games s WHERE s.season = g.season AND s.week = g.week)
           AS n_stale_games,
       (SELECT count(*) FROM fetched_plays f WHERE f.season = g.season AND f.week = g.week) AS n_fetched,
       (SELECT count(*) FROM fetched_plays f WHERE f.season = g.season AND f.week = g.week AND NOT is_kept)
           AS n_discarded
FROM grid g
