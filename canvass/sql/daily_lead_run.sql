-- uses: raw_leads
WITH gates AS (
    SELECT
        (SELECT count(*) FROM raw_places) > 0
        AND (SELECT count(*) FROM stg WHERE place_id IS NULL) = 0
        AND (SELECT count(*) FROM (SELECT place_id FROM stg WHERE place_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0
        AND (SELECT count(*) FROM stg WHERE area IS NULL) = 0
        AND (SELECT count(*) FROM stg WHERE area IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension', 'India')) = 0
        AND (SELECT count(*) FROM stg WHERE length(area) < 3) = 0
        AND (SELECT count(*) FROM leads) > 0
        AND (SELECT count(*) FROM leads WHERE place_id IS NULL OR name IS NULL OR area IS NULL OR city IS NULL) = 0
        AND (SELECT count(*) FROM leads WHERE business_status NOT IN ('OPERATIONAL', 'CLOSED_TEMPORARILY')) = 0
        AND (SELECT count(*) FROM leads WHERE rating < 0 OR rating > 5) = 0
        AND (SELECT 100.0 * count(*) FILTER (WHERE phone_clean IS NOT NULL AND NOT regexp_full_match(phone_clean, '\+91[0-9]{10}'))
             / count(*) FROM leads) < 5 AS ok
)
SELECT rank, name, area, city, business_type, phone, rating, review_count, priority_tier, website, google_maps_url
FROM calls WHERE (SELECT ok FROM gates)
