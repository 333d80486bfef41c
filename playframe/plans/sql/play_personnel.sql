-- uses: sided_slots
WITH labels AS (
    SELECT season, game_key, play_id, side,
           string_agg(n || ' ' || player_position, ', ' ORDER BY player_position) AS label
    FROM (SELECT season, game_key, play_id, side, player_position, count(*) AS n FROM sided_slots GROUP BY ALL)
    GROUP BY ALL
),
entries AS (
    SELECT * FROM sided_slots WHERE side IS NOT NULL
    UNION ALL BY NAME
    SELECT season, game_key, play_id, place, unnest(['offense', 'defense']) AS side FROM sided_slots s
    WHERE s.side IS NULL
),
sides AS (
    SELECT season, game_key, play_id, side, label, count(player_id)::INT AS n,
           string_agg(coalesce(player_id, 'NA'), ';' ORDER BY place) AS ids,
           string_agg(coalesce(player_name, 'NA'), ';' ORDER BY place) AS names,
           string_agg(coalesce(player_position, 'NA'), ';' ORDER BY place) AS positions,
           string_agg(coalesce(uniform_number::VARCHAR, 'NA'), ';' ORDER BY place) AS numbers
    FROM entries LEFT JOIN labels USING (season, game_key, play_id, side)
    GROUP BY ALL
),
plays AS (
    SELECT season, game_key, play_id, string_agg(player_id, ';' ORDER BY place) AS players_on_play
    FROM sided_slots
    GROUP BY ALL
)
SELECT season, game_key, play_id,
       coalesce(o.label, '') AS offense_personnel, coalesce(d.label, '') AS defense_personnel,
       players_on_play,
       coalesce(o.ids, '') AS offense_players, coalesce(d.ids, '') AS defense_players,
       coalesce(o.n, 0) AS n_offense, coalesce(d.n, 0) AS n_defense,
       coalesce(o.names, '') AS offense_names, coalesce(d.names, '') AS defense_names,
       coalesce(o.positions, '') AS offense_positions, coalesce(d.positions, '') AS defense_positions,
       coalesce(o.numbers, '') AS offense_numbers, coalesce(d.numbers, '') AS defense_numbers
FROM plays
LEFT JOIN (FROM sides WHERE side = 'offense') o USING (season, game_key, play_id)
LEFT JOIN (FROM sides WHERE side = 'defense') d USING (season, game_key, play_id)
