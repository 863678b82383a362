WITH d AS (
    SELECT raw_data, CAST(ingested_at AS TIMESTAMP) AS ingested_at, json_extract_string(raw_data, '$.id') AS place_id
    FROM landed_places WHERE ingested_at IS NOT NULL
), r AS (
    SELECT ingested_at, count(*) AS n FROM (SELECT DISTINCT ingested_at, raw_data FROM d) GROUP BY ingested_at
)
SELECT d.ingested_at, count(*) AS "rows", count(DISTINCT place_id) AS distinct_places,
    count(*) FILTER (WHERE raw_data IS NOT NULL AND place_id IS NULL) AS no_id_rows,
    count(*) FILTER (WHERE raw_data IS NULL) AS null_rows,
    count(*) - any_value(r.n) AS repeated_rows
FROM d JOIN r USING (ingested_at) GROUP BY d.ingested_at
