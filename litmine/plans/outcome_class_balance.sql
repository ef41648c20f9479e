-- Labelled rows, class counts, ratio, trainability and balanced weights per outcome.
WITH t AS (
  SELECT target, CASE WHEN v IN ('TRUE', 'True', 'true', '1') THEN 1
                      WHEN v IN ('FALSE', 'False', 'false', '0') THEN 0 END AS label
  FROM (SELECT regexp_replace(translocation_detected, '^\s+|\s+$', '', 'g') AS translocation_detected,
               regexp_replace(placental_accumulation, '^\s+|\s+$', '', 'g') AS placental_accumulation,
               regexp_replace(cytotoxicity_observed, '^\s+|\s+$', '', 'g') AS cytotoxicity_observed
        FROM study_records)
  UNPIVOT (v FOR target IN (translocation_detected, placental_accumulation, cytotoxicity_observed))
), c AS (
  SELECT target, count(label) AS n, count(*) FILTER (WHERE label = 1) AS n_yes,
         count(*) FILTER (WHERE label = 0) AS n_no
  FROM t WHERE label IS NOT NULL GROUP BY target
)
SELECT target, n, n_yes, n_no,
       CASE WHEN greatest(n_yes, n_no) > 0 THEN least(n_yes, n_no) / greatest(n_yes, n_no) END AS ratio,
       n >= 30 AND n_yes > 0 AND n_no > 0 AS trainable,
       CASE WHEN n_yes > 0 THEN n / (2.0 * n_yes) END AS weight_yes,
       CASE WHEN n_no > 0 THEN n / (2.0 * n_no) END AS weight_no
FROM c
