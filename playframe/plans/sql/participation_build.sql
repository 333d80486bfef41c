-- uses: season_participation
SELECT * EXCLUDE (season) FROM season_participation
