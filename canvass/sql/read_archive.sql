-- uses: archive
SELECT path, position, place_id, business_type, cell_id, rating, review_count FROM adocs
