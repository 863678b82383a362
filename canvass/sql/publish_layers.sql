-- uses: leads
SELECT 'stg_places' AS layer, (SELECT count(*) FROM stg) AS row_count
UNION ALL SELECT 'leads', (SELECT count(*) FROM leads)
UNION ALL SELECT 'leads_by_area', (SELECT count(*) FROM (SELECT DISTINCT area, business_type FROM leads))
UNION ALL SELECT 'coverage_stats', 1
