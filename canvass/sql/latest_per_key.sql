-- uses: leads
SELECT * EXCLUDE (raw_data, cell_id) FROM latest
