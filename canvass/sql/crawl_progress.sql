-- uses: cells, archive
SELECT
    (SELECT count(*) FROM grid) AS total_cells,
    (SELECT count(*) FROM grid) - (SELECT count(DISTINCT cell_id) FROM req r WHERE NOT EXISTS (
        SELECT 1 FROM archive_files a WHERE a.cell_id = r.cell_id AND a.business_type = r.business_type)) AS done_cells,
    (SELECT count(DISTINCT cell_id) FROM req r WHERE NOT EXISTS (
        SELECT 1 FROM archive_files a WHERE a.cell_id = r.cell_id AND a.business_type = r.business_type)) AS pending_cells,
    (SELECT count(*) FROM file_state) AS files,
    (SELECT count(*) FROM file_state WHERE state = 'empty') AS empty_files,
    (SELECT count(*) FROM file_state WHERE state = 'bad') AS bad_files,
    (SELECT CAST(coalesce(sum(json_array_length(body)), 0) AS BIGINT) FROM file_state WHERE state = 'good') AS places_found
