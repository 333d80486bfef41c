-- uses: delivered_rows, slot_cells, cleaned
WITH slots AS (
    SELECT raw_row, slot,
           max(clean) FILTER (attribute = 'gsisid') AS player_id,
           max(clean) FILTER (attribute = 'name') AS player_name,
           max(clean) FILTER (attribute = 'position') AS player_position,
           (max(value) FILTER (attribute = 'uniformnumber'))::INT AS uniform_number,
           max(clean) FILTER (attribute = 'tmabbr') AS team
    FROM slot_cells LEFT JOIN cleaned ON raw = value
    GROUP BY raw_row, slot
)
SELECT season, gameid, playid, pid, slots.*
FROM slots JOIN delivered_rows USING (raw_row)
WHERE player_id IS NOT NULL
