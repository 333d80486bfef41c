-- uses: cleaned
SELECT season, gameid, playid, pid,
       (SELECT clean FROM cleaned WHERE raw = p.offense_formation) AS offense_formation,
       (SELECT clean FROM cleaned WHERE raw = p.route) AS route,
       (SELECT clean FROM cleaned WHERE raw = p.defense_coverage_type) AS defense_coverage_type,
       (SELECT clean FROM cleaned WHERE raw = p.defense_man_zone_type) AS defense_man_zone_type,
       (SELECT clean FROM cleaned WHERE raw = p.play_desc) AS play_desc
FROM participation_raw p
