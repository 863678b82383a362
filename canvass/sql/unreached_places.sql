-- uses: leads, cells
WITH pl AS (
    SELECT place_id, business_type, latitude AS lat, longitude AS lng FROM latest
    WHERE place_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND business_type IN ('restaurant', 'catering_service', 'hostel', 'grocery_store')
), searched AS (
    SELECT DISTINCT a.business_type, g.lat, g.lng FROM archive_files a JOIN grid g ON g.cell_id = a.cell_id
    WHERE a.business_type IN ('restaurant', 'catering_service', 'hostel', 'grocery_store')
), reached AS (
    SELECT DISTINCT p.place_id FROM pl p JOIN searched s ON s.business_type = p.business_type
    WHERE 2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin((radians(s.lat) - radians(p.lat)) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(p.lng)) / 2), 2)))) <= 500.0
), gaps AS (
    SELECT * FROM pl WHERE place_id NOT IN (SELECT place_id FROM reached)
)
SELECT gp.place_id, gp.business_type, min(
        2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin((radians(g.lat) - radians(gp.lat)) / 2), 2)
            + cos(radians(gp.lat)) * cos(radians(g.lat)) * pow(sin((radians(g.lng) - radians(gp.lng)) / 2), 2))))) AS nearest_m
FROM gaps gp LEFT JOIN grid g ON true
GROUP BY gp.place_id, gp.business_type
