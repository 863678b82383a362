-- uses: leads
SELECT 'stg_places' AS "table", c AS "check", CAST(v AS DOUBLE) AS value, CASE WHEN v = 0 THEN 'pass' ELSE 'fail' END AS outcome FROM (
    SELECT 'missing_place_id' AS c, count(*) FILTER (WHERE place_id IS NULL) AS v FROM stg
    UNION ALL SELECT 'duplicate_place_id', (SELECT count(*) FROM (SELECT place_id FROM stg WHERE place_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'missing_area', count(*) FILTER (WHERE area IS NULL) FROM stg
    UNION ALL SELECT 'blocked_area', count(*) FILTER (WHERE area IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension', 'India')) FROM stg
    UNION ALL SELECT 'short_area', count(*) FILTER (WHERE length(area) < 3) FROM stg)
