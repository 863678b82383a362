-- uses: cells
SELECT cell_id, lat, lng, business_type FROM req r
WHERE NOT EXISTS (SELECT 1 FROM archive_files a WHERE a.cell_id = r.cell_id AND a.business_type = r.business_type)
