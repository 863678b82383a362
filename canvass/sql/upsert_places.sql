WITH d AS (
    SELECT json_extract_string(raw_data, '$.id') AS place_id, raw_data, CAST(ingested_at AS TIMESTAMP) AS ingested_at
    FROM landed_places WHERE ingested_at IS NOT NULL
), k AS (
    SELECT place_id, raw_data, ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY ingested_at DESC, raw_data ASC NULLS LAST) AS rn
        FROM d WHERE place_id IS NOT NULL)
    WHERE rn = 1
)
SELECT * FROM k
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS place_id, min(raw_data) AS raw_data, ingested_at FROM d WHERE place_id IS NULL GROUP BY ingested_at
