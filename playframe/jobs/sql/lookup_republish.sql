-- uses: schedule_normalize, schedule_ingest
WITH listed AS (SELECT game_key, source_game_id FROM schedule_normalize WHERE season >= 2022),
landed AS (SELECT game_key, source_game_id FROM schedule_ingest WHERE season >= 2022),
first_run AS (
    SELECT CASE WHEN count(*) = 0 OR count(game_key || source_game_id) < count(*) THEN 'incomplete'
                WHEN list_sort(list(DISTINCT source_game_id))
                     = (SELECT list_sort(list(DISTINCT source_game_id)) FROM published_game_ids) THEN 'unchanged'
                ELSE 'written' END AS outcome
    FROM listed
),
after_first AS (
    FROM listed WHERE (FROM first_run) = 'written'
    UNION ALL
    FROM published_game_ids WHERE (FROM first_run) <> 'written'
),
second_run AS (
    SELECT CASE WHEN count(*) = 0 OR count(game_key || source_game_id) < count(*) THEN 'incomplete'
                WHEN list_sort(list(DISTINCT source_game_id))
                     = (SELECT list_sort(list(DISTINCT source_game_id)) FROM after_first) THEN 'unchanged'
                ELSE 'written' END AS outcome
    FROM landed
),
after_second AS (
    FROM landed WHERE (FROM second_run) = 'written'
    UNION ALL
    FROM after_first WHERE (FROM second_run) <> 'written'
),
runs AS (
    SELECT 1 AS run_no, (FROM first_run) AS outcome, * FROM after_first
    UNION ALL
    SELECT 2, (FROM second_run), * FROM after_second
    UNION ALL
    SELECT 3, replace((FROM second_run), 'written', 'unchanged'), * FROM after_second
)
SELECT run_no, outcome, row_number() OVER (PARTITION BY run_no ORDER BY source_game_id DESC, game_key) AS row_no,
       game_key, source_game_id
FROM runs
