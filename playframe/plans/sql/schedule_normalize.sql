-- uses: listed_games
SELECT * EXCLUDE (response_id, record_no, fetched_at) FROM listed_games WHERE response_id IS NULL
