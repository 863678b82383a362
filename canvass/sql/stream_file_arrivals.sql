-- uses: archive
SELECT run_date, business_type, count(*) AS files,
    count(*) FILTER (WHERE state = 'empty') AS empty_files,
    count(*) FILTER (WHERE state = 'bad') AS bad_files,
    CAST(coalesce(sum(CASE WHEN state = 'good' THEN json_array_length(body) END), 0) AS BIGINT) AS documents,
    count(*) FILTER (WHERE written_at >= CAST(run_date AS TIMESTAMP) + INTERVAL 1 DAY) AS late_files
FROM file_state GROUP BY run_date, business_type
