-- uses: slot_cells
SELECT c.season, c.attribute, slot, count(*) AS n_rows,
       count(*) FILTER (c.value IS NULL) AS n_null,
       count(*) FILTER (c.value = '') AS n_blank,
       count(DISTINCT c.value) AS n_distinct,
       count(c.value) FILTER (id.value IS NULL) AS n_orphan
FROM slot_cells c JOIN (FROM slot_cells WHERE attribute = 'gsisid') id USING (raw_row, slot)
GROUP BY ALL
