-- uses: participation_texts
SELECT DISTINCT raw, clean FROM participation_texts
