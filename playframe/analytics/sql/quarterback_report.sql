-- uses: dropbacks, slot_rows
WITH passers AS (
    SELECT raw_row, min(player_id) AS player_id
    FROM slot_rows
    WHERE player_position = 'QB' AND player_id <> ''
    GROUP BY raw_row
    HAVING count(DISTINCT slot_rows.player_id) = 1
)
SELECT season, player_id, count(*) AS n_dropbacks, avg(was_pressure::INT) AS pressure_rate,
       avg(is_catchable_ball::INT) AS catchable_rate, avg(is_interception_worthy::INT) AS interception_worthy_rate,
       avg(time_to_throw) FILTER (isfinite(time_to_throw)) AS mean_time,
       count(*) FILTER (is_qb_fault_sack) AS n_fault_sacks
FROM dropbacks JOIN passers USING (raw_row)
GROUP BY ALL
