-- uses: leads
WITH a AS (
    SELECT * EXCLUDE (rn),
        (phone_clean IS NOT NULL AND replace(phone_clean, '+91', '') NOT LIKE '1800%'
         AND replace(phone_clean, '+91', '') NOT LIKE '1860%') AS has_phone,
        CASE WHEN rating IS NULL OR review_count < 10 THEN 'LOW'
             WHEN rating >= 4.2 AND review_count >= 300 THEN 'HIGH'
             WHEN rating >= 4.0 AND review_count >= 10 THEN 'MEDIUM'
             WHEN rating >= 3.5 AND review_count >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS priority_tier
    FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY ingested_at DESC NULLS FIRST, raw_data ASC NULLS LAST) AS rn
          FROM stg_raw WHERE ingested_at <= TIMESTAMP '2026-06-01 00:00:00')
    WHERE rn = 1 AND business_status IS NOT NULL AND business_status <> 'PERMANENTLY_CLOSED'
), b AS (
    SELECT * EXCLUDE (rn),
        (phone_clean IS NOT NULL AND replace(phone_clean, '+91', '') NOT LIKE '1800%'
         AND replace(phone_clean, '+91', '') NOT LIKE '1860%') AS has_phone,
        CASE WHEN rating IS NULL OR review_count < 10 THEN 'LOW'
             WHEN rating >= 4.2 AND review_count >= 300 THEN 'HIGH'
             WHEN rating >= 4.0 AND review_count >= 10 THEN 'MEDIUM'
             WHEN rating >= 3.5 AND review_count >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS priority_tier
    FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY ingested_at DESC NULLS FIRST, raw_data ASC NULLS LAST) AS rn
          FROM stg_raw WHERE ingested_at <= TIMESTAMP '2026-09-01 00:00:00')
    WHERE rn = 1 AND business_status IS NOT NULL AND business_status <> 'PERMANENTLY_CLOSED'
), ca AS (SELECT place_id, priority_tier FROM a WHERE has_phone AND place_id IS NOT NULL),
cb AS (SELECT place_id, priority_tier FROM b WHERE has_phone AND place_id IS NOT NULL)
SELECT coalesce(ca.place_id, cb.place_id) AS place_id,
    CASE WHEN ca.place_id IS NULL THEN 'added' WHEN cb.place_id IS NULL THEN 'removed' ELSE 'tier_changed' END AS change,
    ca.priority_tier AS tier_before, cb.priority_tier AS tier_after
FROM ca FULL OUTER JOIN cb ON ca.place_id = cb.place_id
WHERE ca.place_id IS NULL OR cb.place_id IS NULL OR ca.priority_tier <> cb.priority_tier
