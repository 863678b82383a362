-- uses: archive
SELECT place_id, first_seen_at, first_path, first_cell_id, first_business_type FROM (
    SELECT place_id, written_at AS first_seen_at, path AS first_path, cell_id AS first_cell_id,
        business_type AS first_business_type,
        row_number() OVER (PARTITION BY place_id ORDER BY written_at, path, position) AS rn
    FROM adocs WHERE place_id IS NOT NULL)
WHERE rn = 1
