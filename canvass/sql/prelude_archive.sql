files AS (
    SELECT path, any_value(cell_id) AS cell_id, any_value(business_type) AS business_type,
           any_value(run_date) AS run_date, CAST(any_value(written_at) AS TIMESTAMP) AS written_at,
           any_value(size_bytes) AS size_bytes, any_value(body) AS body
    FROM archive_files GROUP BY path
),
file_state AS (
    SELECT *,
        CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'ARRAY' THEN 'bad'
             WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'good' END AS state
    FROM files
),
elems AS (
    SELECT path, cell_id AS file_cell_id, business_type AS file_business_type, run_date, written_at,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position, body
    FROM file_state WHERE state = 'good'
),
adocs AS (
    SELECT path, file_cell_id, file_business_type, run_date, written_at, CAST(position AS INTEGER) AS position,
        json_extract_string(body, '$[' || position || '].id') AS place_id,
        json_extract_string(body, '$[' || position || ']._business_type') AS business_type,
        json_extract_string(body, '$[' || position || ']._h3_index') AS cell_id,
        TRY_CAST(json_extract(body, '$[' || position || '].rating') AS DOUBLE) AS rating,
        TRY_CAST(json_extract(body, '$[' || position || '].userRatingCount') AS BIGINT) AS review_count
    FROM elems
)
