-- uses: archive
SELECT path, cell_id, business_type, written_at, size_bytes FROM file_state WHERE state = 'bad'
