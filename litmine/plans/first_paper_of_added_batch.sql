-- One paper per trimmed PMID of the additional batch: the smallest pos.
SELECT pmid, min(pos) AS pos
FROM (SELECT regexp_replace(pmid, '^\s+|\s+$', '', 'g') AS pmid, pos FROM papers
      WHERE batch = 'additional')
WHERE pmid IS NOT NULL AND pmid <> ''
GROUP BY pmid
