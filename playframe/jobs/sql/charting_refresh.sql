-- uses: refresh_rows
SELECT * EXCLUDE (fate) FROM refresh_rows WHERE fate <> 'removed'
