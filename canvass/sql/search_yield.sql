-- uses: archive
SELECT f.business_type, f.files, f.bad_files, f.empty_files, f.documents, coalesce(d.distinct_places, 0) AS distinct_places,
    CASE WHEN f.documents > 0 THEN
        ((2000 * (f.documents - coalesce(d.distinct_places, 0)) + f.documents) // (2 * f.documents)) / 10.0 END AS repeat_pct
FROM (
    SELECT business_type, count(*) AS files,
        count(*) FILTER (WHERE state = 'bad') AS bad_files,
        count(*) FILTER (WHERE state = 'empty') AS empty_files,
        CAST(coalesce(sum(CASE WHEN state = 'good' THEN json_array_length(body) ELSE 0 END), 0) AS BIGINT) AS documents
    FROM file_state GROUP BY business_type) f
LEFT JOIN (
    SELECT file_business_type AS business_type, count(DISTINCT place_id) AS distinct_places
    FROM adocs WHERE place_id IS NOT NULL GROUP BY 1) d
ON d.business_type = f.business_type
