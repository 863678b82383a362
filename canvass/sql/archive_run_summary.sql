-- uses: archive
WITH f AS (
    SELECT *, regexp_extract(path, '^raw/[^/]+/([^/]+)/', 1) AS run_id FROM file_state
), d AS (
    SELECT *, regexp_extract(path, '^raw/[^/]+/([^/]+)/', 1) AS run_id FROM adocs WHERE place_id IS NOT NULL
), first_seen AS (
    SELECT run_date, run_id, count(*) AS new_places FROM (
        SELECT place_id, run_date, run_id,
            row_number() OVER (PARTITION BY place_id ORDER BY written_at, path) AS rn
        FROM d)
    WHERE rn = 1 GROUP BY run_date, run_id
), runs AS (
    SELECT run_date, run_id, count(*) AS files, count(DISTINCT cell_id) AS cells,
        count(DISTINCT business_type) AS business_types,
        count(*) FILTER (WHERE state = 'empty') AS empty_files,
        count(*) FILTER (WHERE state = 'bad') AS bad_files,
        CAST(coalesce(sum(CASE WHEN state = 'good' THEN json_array_length(body) END), 0) AS BIGINT) AS documents
    FROM f GROUP BY run_date, run_id
), places AS (
    SELECT run_date, run_id, count(DISTINCT place_id) AS distinct_places FROM d GROUP BY run_date, run_id
)
SELECT r.run_date, r.run_id, r.files, r.cells, r.business_types, r.empty_files, r.bad_files, r.documents,
    coalesce(p.distinct_places, 0) AS distinct_places, coalesce(n.new_places, 0) AS new_places
FROM runs r
LEFT JOIN places p ON p.run_date = r.run_date AND p.run_id = r.run_id
LEFT JOIN first_seen n ON n.run_date = r.run_date AND n.run_id = r.run_id
