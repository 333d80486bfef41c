-- uses: schedule_normalize, charting_normalize
SELECT *
FROM charting_normalize
WHERE season IN (SELECT season FROM schedule_normalize WHERE updated IS NOT NULL)
  AND week IN (SELECT week FROM schedule_normalize WHERE updated IS NOT NULL)
