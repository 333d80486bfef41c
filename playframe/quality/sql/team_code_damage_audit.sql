-- uses: participation_texts
SELECT field, raw AS raw_value, recoded AS new_value, sum(n_cells)::BIGINT AS n_cells, field = 'tmabbr' AS intended
FROM (SELECT *, regexp_replace(column_name, '_\d+$', '') AS field FROM participation_texts)
WHERE raw <> recoded
GROUP BY ALL
