-- uses: cells
SELECT cell_id, lat, lng, business_type FROM req
