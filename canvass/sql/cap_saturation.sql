-- uses: archive
SELECT f.cell_id, f.business_type, f.files, f.saturated_files, f.max_results, coalesce(d.distinct_places, 0) AS distinct_places
FROM (
    SELECT cell_id, business_type, count(*) AS files,
        count(*) FILTER (WHERE json_array_length(body) = 20) AS saturated_files,
        CAST(max(json_array_length(body)) AS INTEGER) AS max_results
    FROM file_state WHERE state <> 'bad' GROUP BY cell_id, business_type) f
LEFT JOIN (
    SELECT file_cell_id AS cell_id, file_business_type AS business_type, count(DISTINCT place_id) AS distinct_places
    FROM adocs WHERE place_id IS NOT NULL GROUP BY 1, 2) d
ON d.cell_id = f.cell_id AND d.business_type = f.business_type
