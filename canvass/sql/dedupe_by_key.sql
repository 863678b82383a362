-- uses: archive
SELECT place_id, business_type, cell_id, path, position, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id
            ORDER BY business_type ASC NULLS LAST, cell_id ASC NULLS LAST, path ASC NULLS LAST, position) AS rn,
        count(*) OVER (PARTITION BY place_id) AS copies
    FROM adocs)
WHERE rn = 1
