-- uses: leads
SELECT city, area, priority_tier, 3 AS level, count(*) AS leads, count(*) FILTER (WHERE has_phone) AS callable
FROM leads GROUP BY city, area, priority_tier
UNION ALL
SELECT city, area, NULL, 2, count(*), count(*) FILTER (WHERE has_phone) FROM leads GROUP BY city, area
UNION ALL
SELECT city, NULL, NULL, 1, count(*), count(*) FILTER (WHERE has_phone) FROM leads GROUP BY city
UNION ALL
SELECT NULL, NULL, NULL, 0, count(*), count(*) FILTER (WHERE has_phone) FROM leads
