-- uses: cells
SELECT g.cell_id, g.lat, g.lng, f.last_written, f.types_present FROM grid g JOIN (
    SELECT cell_id, CAST(max(written_at) AS TIMESTAMP) AS last_written,
        CAST(count(DISTINCT business_type) AS INTEGER) AS types_present
    FROM archive_files
    WHERE business_type IN ('restaurant', 'catering_service', 'hostel', 'grocery_store')
    GROUP BY cell_id) f ON f.cell_id = g.cell_id
WHERE f.last_written < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
