-- Distinct papers whose trimmed PMID is non-empty and not in the evidence table.
SELECT DISTINCT p.pos, p.pmid
FROM (SELECT pos, regexp_replace(pmid, '^\s+|\s+$', '', 'g') AS pmid FROM papers) p
WHERE p.pmid IS NOT NULL AND p.pmid <> ''
  AND p.pmid NOT IN (SELECT regexp_replace(pmid, '^\s+|\s+$', '', 'g') FROM study_records
                     WHERE pmid IS NOT NULL)
