-- uses: converted_plays
SELECT * FROM converted_plays WHERE response_id IS NOT NULL
