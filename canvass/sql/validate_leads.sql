-- uses: leads
SELECT 'leads' AS "table", c AS "check", CAST(v AS DOUBLE) AS value,
    CASE WHEN c = 'row_count' AND v > 0 THEN 'pass'
         WHEN c = 'phone_format_pct' AND v < 5 THEN 'pass'
         WHEN c NOT IN ('row_count', 'phone_format_pct') AND v = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
    SELECT 'row_count' AS c, CAST(count(*) AS DOUBLE) AS v FROM leads
    UNION ALL SELECT 'missing_place_id', count(*) FILTER (WHERE place_id IS NULL) FROM leads
    UNION ALL SELECT 'missing_name', count(*) FILTER (WHERE name IS NULL) FROM leads
    UNION ALL SELECT 'missing_area', count(*) FILTER (WHERE area IS NULL) FROM leads
    UNION ALL SELECT 'missing_city', count(*) FILTER (WHERE city IS NULL) FROM leads
    UNION ALL SELECT 'duplicate_place_id', (SELECT count(*) FROM (SELECT place_id FROM leads WHERE place_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'invalid_status', count(*) FILTER (WHERE business_status NOT IN ('OPERATIONAL', 'CLOSED_TEMPORARILY')) FROM leads
    UNION ALL SELECT 'rating_range', count(*) FILTER (WHERE rating < 0 OR rating > 5) FROM leads
    UNION ALL SELECT 'phone_format_pct', CASE WHEN count(*) > 0 THEN
        100.0 * count(*) FILTER (WHERE phone_clean IS NOT NULL AND NOT regexp_full_match(phone_clean, '\+91[0-9]{10}')) / count(*) END FROM leads)
