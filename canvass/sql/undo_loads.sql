-- uses: leads
WITH marked AS (
    SELECT place_id, raw_data, ingested_at,
        ingested_at >= TIMESTAMP '2026-04-01' AND ingested_at < TIMESTAMP '2026-07-01' AS bad
    FROM docs WHERE place_id IS NOT NULL AND ingested_at IS NOT NULL
), before AS (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY ingested_at DESC, raw_data) AS rn FROM marked
), after AS (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY ingested_at DESC, raw_data) AS rn FROM marked WHERE NOT bad
)
SELECT b.place_id, CASE WHEN a.place_id IS NULL THEN 'removed' ELSE 'restored' END AS change,
    b.ingested_at AS undone_at, a.ingested_at AS restored_at, a.raw_data
FROM before b LEFT JOIN (SELECT * FROM after WHERE rn = 1) a USING (place_id)
WHERE b.rn = 1 AND b.bad
