-- uses: converted_plays
SELECT * EXCLUDE (response_id, record_no) FROM converted_plays WHERE response_id IS NULL
