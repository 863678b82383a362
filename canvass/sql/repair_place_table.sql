-- uses: archive, leads
WITH archived AS (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY written_at DESC, path, position) AS rn
    FROM adocs WHERE place_id IS NOT NULL
), loaded AS (
    SELECT place_id, max(ingested_at) AS loaded_at FROM docs WHERE place_id IS NOT NULL GROUP BY 1
)
SELECT a.place_id, CASE WHEN l.loaded_at IS NULL THEN 'missing' ELSE 'outdated' END AS problem, a.path, a.written_at, l.loaded_at
FROM archived a LEFT JOIN loaded l USING (place_id)
WHERE a.rn = 1 AND (l.loaded_at IS NULL OR l.loaded_at < a.written_at)
