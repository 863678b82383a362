-- uses: leads
SELECT
    count(*) AS total_leads,
    count(phone_clean) AS leads_with_phone,
    count(*) - count(phone_clean) AS leads_without_phone,
    CASE WHEN count(*) > 0 THEN ((2000 * count(phone_clean) + count(*)) // (2 * count(*))) / 10.0 END AS phone_coverage_pct,
    CASE WHEN count(rating) > 0 THEN
        ((200 * sum(CAST(round(rating * 1000000) AS HUGEINT)) + 1000000 * count(rating))
          // (2000000 * count(rating))) / 100.0 END AS avg_rating,
    count(DISTINCT area) AS areas_covered,
    count(DISTINCT business_type) AS business_types_count,
    max(ingested_at) AS last_pipeline_run,
    coalesce(
        (SELECT map_from_entries(list(struct_pack(k := business_type, v := n) ORDER BY business_type))
         FROM (SELECT business_type, count(*) AS n FROM leads WHERE business_type IS NOT NULL GROUP BY business_type)),
        CAST(MAP {} AS MAP(VARCHAR, BIGINT))) AS leads_by_business_type
FROM leads
