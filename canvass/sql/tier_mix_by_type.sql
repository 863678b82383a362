-- uses: leads
SELECT business_type, count(*) AS leads,
    count(*) FILTER (WHERE priority_tier = 'HIGH') AS high,
    count(*) FILTER (WHERE priority_tier = 'MEDIUM') AS medium,
    count(*) FILTER (WHERE priority_tier = 'LOW') AS low,
    count(*) FILTER (WHERE has_phone) AS callable,
    ((2000 * count(*) FILTER (WHERE has_phone) + count(*)) // (2 * count(*))) / 10.0 AS callable_pct
FROM leads GROUP BY business_type
