-- uses: charting_normalize
SELECT * FROM charting_normalize WHERE season IN (2023, 2025) AND week IN (1, 7, 13)
