-- Rows per publication year as written, junk years included, markers and NULL skipped.
SELECT year, count(*) AS n
FROM study_records
WHERE year IS NOT NULL AND year <> 'not_mentioned'
GROUP BY year
ORDER BY year
