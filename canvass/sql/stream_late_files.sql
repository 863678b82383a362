-- uses: archive
SELECT path, cell_id, business_type, run_date, written_at,
    date_diff('microsecond', CAST(run_date AS TIMESTAMP), written_at) / 3600000000.0 AS delay_hours
FROM files WHERE written_at >= CAST(run_date AS TIMESTAMP) + INTERVAL 1 DAY
