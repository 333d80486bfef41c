-- Participation rows with a number that tells repeats apart.
SELECT row_number() OVER () AS raw_row, * FROM participation_raw
