-- uses: archive
SELECT path, cell_id, business_type, run_date, written_at, size_bytes FROM files
