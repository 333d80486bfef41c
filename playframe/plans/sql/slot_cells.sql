-- uses: delivered_rows
-- Every slot cell as uncleaned text, nulls included.
SELECT raw_row, season, regexp_extract(name, '([a-z]+)_\d+$', 1) AS attribute,
       regexp_extract(name, '\d+$')::INT AS slot, value
FROM (SELECT raw_row, season, COLUMNS('_\d+$')::VARCHAR FROM delivered_rows)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_\d+$')))
