-- uses: decoded_rows
SELECT * EXCLUDE (raw_row) FROM decoded_rows
