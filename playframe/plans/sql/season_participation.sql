-- uses: link_rows, decoded_rows, play_personnel
-- The participation table of the seasons that pass their checks, with each row's season.
SELECT l.season, l.game_key, old_game_id, l.play_id, possession_team, offense_formation, offense_personnel,
       defenders_in_box, defense_personnel, n_pass_rushers AS number_of_pass_rushers,
       players_on_play, offense_players, defense_players, n_offense, n_defense,
       NULL::DOUBLE AS ngs_air_yards, time_to_throw, was_pressure, route, defense_man_zone_type, defense_coverage_type,
       offense_names, defense_names, offense_positions, defense_positions, offense_numbers, defense_numbers
FROM link_rows l
LEFT JOIN play_personnel USING (season, game_key, play_id)
JOIN decoded_rows USING (raw_row)
WHERE l.season BETWEEN 2023 AND 2026
  AND l.season NOT IN (SELECT season FROM link_rows WHERE link_state = 'ambiguous')
  AND EXISTS (FROM charting_store)
