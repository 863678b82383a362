-- uses: leads
SELECT coalesce(
    (SELECT map_from_entries(list(struct_pack(k := business_type, v := n) ORDER BY business_type))
     FROM (SELECT business_type, count(*) AS n FROM leads WHERE business_type IS NOT NULL GROUP BY business_type)),
    CAST(MAP {} AS MAP(VARCHAR, BIGINT))) AS leads_by_business_type
