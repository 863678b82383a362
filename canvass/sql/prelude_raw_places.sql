raw_docs AS (
    SELECT path, position, written_at,
        json_extract_string(body, '$[' || position || '].id') AS place_id,
        CAST(json_extract(body, '$[' || position || ']') AS VARCHAR) AS raw_data
    FROM elems
),
raw_places AS (
    SELECT raw_data, TIMESTAMP '2027-01-01 00:00:00' AS ingested_at FROM (
        SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY written_at DESC, path, position) AS rn
        FROM raw_docs WHERE place_id IS NOT NULL)
    WHERE rn = 1
)
