-- uses: leads
SELECT area, count(*) AS leads, count(*) FILTER (WHERE has_phone) AS callable_leads,
    ((2000 * count(*) FILTER (WHERE has_phone) + count(*)) // (2 * count(*))) / 10.0 AS callable_pct,
    count(DISTINCT CASE WHEN search_lat IS NOT NULL AND search_lng IS NOT NULL
        THEN {'lat': search_lat, 'lng': search_lng} END) AS search_centres
FROM leads GROUP BY area
HAVING 100 * count(*) FILTER (WHERE has_phone) < 75 * count(*)
