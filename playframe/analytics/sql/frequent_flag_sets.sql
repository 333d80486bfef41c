WITH RECURSIVE held AS (
    SELECT play, flag
    FROM (SELECT row_number() OVER () AS play, * FROM charting_store) UNPIVOT (value FOR flag IN (COLUMNS('^is_')))
    WHERE value
),
rated AS (
    SELECT *, count(*) OVER (PARTITION BY flag) / (SELECT count(*) FROM charting_store) AS support FROM held
),
sets(play, flags, by_chance) AS (
    SELECT play, [flag], support FROM rated
    UNION ALL
    SELECT play, list_append(flags, flag), by_chance * support FROM sets JOIN rated USING (play) WHERE flag > flags[-1]
)
SELECT array_to_string(sets.flags, ',') AS flags, len(sets.flags)::INT AS n_flags, count(*) AS n_plays,
       count(*) / (SELECT count(*) FROM charting_store) AS support,
       count(*) / (SELECT count(*) FROM charting_store) / max(by_chance) AS lift
FROM sets
GROUP BY sets.flags
HAVING count(*) * 1000 >= (SELECT count(*) FROM charting_store)
