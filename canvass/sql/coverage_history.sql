-- uses: leads
WITH days AS (
    SELECT CAST(ingested_at AS DATE) AS load_date, max(ingested_at) AS last_load
    FROM docs WHERE ingested_at IS NOT NULL GROUP BY 1
),
then_newest AS (
    SELECT load_date, last_load, s.*, row_number() OVER (
        PARTITION BY load_date, place_id ORDER BY ingested_at DESC, raw_data NULLS LAST) AS rn
    FROM days JOIN stg_raw s ON s.ingested_at <= last_load
),
then_leads AS (
    SELECT *, rating IS NULL OR review_count < 10 AS unproven FROM then_newest
    WHERE rn = 1 AND business_status <> 'PERMANENTLY_CLOSED'
),
tiers AS (
    SELECT *, CASE WHEN unproven THEN 'LOW' WHEN rating >= 4.2 AND review_count >= 300 THEN 'HIGH'
        WHEN rating >= 4.0 OR rating >= 3.5 AND review_count >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS tier
    FROM then_leads
)
SELECT d.load_date, d.last_load, count(tier) AS total_leads,
    count(*) FILTER (WHERE phone_clean IS NOT NULL AND replace(phone_clean, '+91', '') NOT LIKE '1800%'
                     AND replace(phone_clean, '+91', '') NOT LIKE '1860%') AS callable_leads,
    count(*) FILTER (WHERE tier = 'HIGH') AS high_leads, count(*) FILTER (WHERE tier = 'MEDIUM') AS medium_leads,
    count(*) FILTER (WHERE tier = 'LOW') AS low_leads,
    count(*) FILTER (WHERE CAST(ingested_at AS DATE) = d.load_date) AS refreshed_leads
FROM days d LEFT JOIN tiers t ON t.load_date = d.load_date GROUP BY ALL
