-- uses: leads
WITH r AS (SELECT place_id, ingested_at, cell_id FROM stg_raw WHERE place_id IS NOT NULL AND ingested_at IS NOT NULL),
m AS (SELECT place_id, max(ingested_at) AS last_seen FROM r GROUP BY place_id)
SELECT m.place_id, m.last_seen,
    (SELECT min(r.cell_id) FROM r WHERE r.place_id = m.place_id AND r.ingested_at = m.last_seen) AS cell_id,
    CAST(floor(date_diff('microsecond', m.last_seen, TIMESTAMP '2027-01-01 00:00:00') / 86400000000.0) AS INTEGER) AS days_since
FROM m WHERE m.last_seen < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 90 DAY
