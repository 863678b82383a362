-- uses: archive
SELECT place_id, path, position, business_type, cell_id, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY written_at DESC, path ASC, position ASC) AS rn
    FROM adocs WHERE place_id IS NOT NULL)
WHERE rn = 1
