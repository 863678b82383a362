-- uses: leads
WITH r AS (SELECT * FROM stg_raw WHERE place_id IS NOT NULL AND ingested_at IS NOT NULL),
n AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY ingested_at DESC, raw_data ASC NULLS LAST) AS rn FROM r)
    WHERE rn = 1
), o AS (
    SELECT place_id, max(ingested_at) AS last_open_at FROM r WHERE business_status = 'OPERATIONAL' GROUP BY place_id
)
SELECT n.place_id, n.name, n.business_status AS status, o.last_open_at,
    (SELECT min(r2.ingested_at) FROM r r2 WHERE r2.place_id = n.place_id AND r2.ingested_at > o.last_open_at
        AND r2.business_status IS NOT NULL AND r2.business_status <> 'OPERATIONAL') AS closed_seen_at
FROM n JOIN o ON o.place_id = n.place_id
WHERE n.business_status IN ('CLOSED_PERMANENTLY', 'PERMANENTLY_CLOSED', 'CLOSED_TEMPORARILY')
  AND EXISTS (SELECT 1 FROM r r3 WHERE r3.place_id = n.place_id AND r3.business_status = 'OPERATIONAL'
              AND r3.ingested_at < n.ingested_at)
