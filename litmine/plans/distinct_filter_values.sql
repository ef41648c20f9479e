-- Filter choices per facet: distinct values that are not NULL, empty or not_mentioned.
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS pos
FROM (SELECT DISTINCT facet, value FROM study_records
      UNPIVOT (value FOR facet IN (core_material, model_type, species, source)))
WHERE value IS NOT NULL AND value NOT IN ('', 'not_mentioned')
