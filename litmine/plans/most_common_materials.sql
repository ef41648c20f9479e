-- The 15 most common core_material values (as written), ties by value.
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n
FROM (SELECT core_material AS value, count(*) AS n FROM study_records
      WHERE core_material IS NOT NULL GROUP BY core_material)
QUALIFY rank <= 15
