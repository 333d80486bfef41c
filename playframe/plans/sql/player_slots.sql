-- uses: slot_rows
SELECT * EXCLUDE (raw_row) FROM slot_rows
