-- Gestational day from stage text: term 19, preterm 17, else a leading number (optional
-- GD/gd/E/e prefix) when at most 21.
WITH s AS (
  SELECT ord, regexp_replace(gestational_stage, '^\s+|\s+$', '', 'g') AS t FROM study_records
), n AS (
  SELECT ord, t,
         CASE WHEN t IN ('not_mentioned', '', 'none', 'NM') THEN NULL ELSE t END AS v,
         TRY_CAST(NULLIF(regexp_extract(t, '^(?:GD|gd|E|e)?(\d+(?:\.\d+)?)', 1), '') AS DOUBLE) AS num
  FROM s
)
SELECT ord,
       CASE WHEN v IS NULL THEN NULL
            WHEN lower(v) = 'term' THEN 19.0
            WHEN lower(v) = 'preterm' THEN 17.0
            WHEN num <= 21 THEN num END AS gd
FROM n
