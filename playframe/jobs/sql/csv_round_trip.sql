SELECT pid, gameid, playid, season, offense_formation, route, defense_coverage_type, defense_man_zone_type,
       defenders_in_box, time_to_throw, was_pressure, play_desc
FROM participation_raw
