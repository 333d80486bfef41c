-- uses: charting_ingest
SELECT * FROM charting_ingest
