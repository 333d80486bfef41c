-- uses: delivered_rows, cleaned
SELECT raw_row, season, gameid, playid, pid,
       CASE formation.clean WHEN 'P' THEN 'PISTOL' WHEN 'S' THEN 'SHOTGUN' WHEN 'U' THEN 'UNDER CENTER' END
           AS offense_formation,
       upper(regexp_replace(routes.clean, '[0-9]+ - ', '', 'g')) AS route,
       CASE
           WHEN coverage.clean IN ('0', '1', '2', '3', '4', '6', '9') THEN 'COVER_' || coverage.clean
           WHEN coverage.clean = '2M' THEN '2_MAN'
           WHEN coverage.clean = 'C' THEN 'COMBO'
           WHEN coverage.clean = 'N' THEN 'BLOWN'
       END AS defense_coverage_type,
       scheme.clean AS defense_man_zone_type,
       defenders_in_box, time_to_throw, was_pressure
FROM delivered_rows p
LEFT JOIN cleaned formation ON formation.raw = p.offense_formation
LEFT JOIN cleaned routes ON routes.raw = p.route
LEFT JOIN cleaned coverage ON coverage.raw = p.defense_coverage_type
LEFT JOIN cleaned scheme ON scheme.raw = p.defense_man_zone_type
