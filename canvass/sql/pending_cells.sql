-- uses: cells
SELECT cell_id, any_value(lat) AS lat, any_value(lng) AS lng, CAST(count(*) AS INTEGER) AS missing_types FROM req r
WHERE NOT EXISTS (SELECT 1 FROM archive_files a WHERE a.cell_id = r.cell_id AND a.business_type = r.business_type)
GROUP BY cell_id
