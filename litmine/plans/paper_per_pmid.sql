-- One paper per trimmed PMID of the found and enriched files: enriched wins, then the
-- largest pos.
SELECT pmid, arg_max(pos, prio * 1e15 + pos) AS pos
FROM (SELECT DISTINCT regexp_replace(pmid, '^\s+|\s+$', '', 'g') AS pmid, pos,
             CASE WHEN batch = 'enriched' THEN 2 ELSE 1 END AS prio
      FROM papers WHERE batch IN ('found', 'enriched'))
WHERE pmid IS NOT NULL AND pmid <> ''
GROUP BY pmid
