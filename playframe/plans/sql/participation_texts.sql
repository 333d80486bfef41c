-- Every distinct text of each participation column, with team codes replaced and then fully cleaned.
WITH cells AS (
    UNPIVOT (SELECT COLUMNS('formation|route|_type|desc|name|position|tmabbr|tmjers|gsisid') FROM participation_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE raw
)
SELECT column_name, raw, count(*) AS n_cells,
       raw.replace('JAC', 'JAX').replace('STL', 'LA').replace('SL', 'LA').replace('LAR', 'LA')
          .replace('ARZ', 'ARI').replace('BLT', 'BAL').replace('CLV', 'CLE').replace('HST', 'HOU')
          .replace('SD', 'LAC').replace('OAK', 'LV') AS recoded,
       trim(regexp_replace(recoded, '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS clean
FROM cells
GROUP BY column_name, raw
