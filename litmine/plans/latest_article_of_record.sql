-- Each record with a PMCID and its most recently fetched article of the same PMCID.
WITH r AS (
  SELECT ord, regexp_replace(regexp_replace(pmcid, '^\s+|\s+$', '', 'g'), '^PMC', '') AS pmcid
  FROM study_records
  WHERE regexp_replace(pmcid, '^\s+|\s+$', '', 'g') NOT IN ('not_mentioned', '', 'none', 'NM')
), a AS (
  SELECT regexp_replace(regexp_replace(pmcid, '^\s+|\s+$', '', 'g'), '^PMC', '') AS pmcid,
         max(fetched_at) AS fetched_at
  FROM article_xml GROUP BY 1
)
SELECT r.ord, r.pmcid, a.fetched_at FROM r JOIN a USING (pmcid) WHERE r.pmcid <> ''
