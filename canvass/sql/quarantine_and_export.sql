-- uses: leads
WITH judged AS (
    SELECT *, nullif(array_to_string(list_sort(list_filter([
        CASE WHEN place_id IS NULL THEN 'missing_place_id' END,
        CASE WHEN name IS NULL THEN 'missing_name' END,
        CASE WHEN area IS NULL THEN 'missing_area' END,
        CASE WHEN city IS NULL THEN 'missing_city' END,
        CASE WHEN area IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension', 'India') THEN 'blocked_area' END,
        CASE WHEN length(area) < 3 THEN 'short_area' END,
        CASE WHEN business_status NOT IN ('OPERATIONAL', 'CLOSED_TEMPORARILY') THEN 'invalid_status' END,
        CASE WHEN rating < 0 OR rating > 5 THEN 'rating_range' END,
        CASE WHEN NOT regexp_full_match(phone_clean, '\+91[0-9]{10}') THEN 'phone_format_pct' END
    ], lambda x: x IS NOT NULL)), ','), '') AS failed_checks
    FROM leads
)
SELECT place_id, failed_checks,
    CASE WHEN failed_checks IS NULL AND has_phone THEN row_number() OVER (
        PARTITION BY failed_checks IS NULL AND has_phone
        ORDER BY CASE priority_tier WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END,
                 rating DESC NULLS FIRST, review_count DESC NULLS FIRST, place_id) END AS call_rank
FROM judged
