-- uses: leads
WITH known AS (
    SELECT place_id, area, city, latitude AS lat, longitude AS lng,
        area IS NOT NULL AND length(area) >= 3
        AND area NOT IN ('Line', 'Road', 'Lane', 'Main', 'Cross', 'Street', 'Extension', 'India') AS usable
    FROM latest WHERE place_id IS NOT NULL
), pairs AS (
    SELECT a.place_id, b.place_id AS source_place_id, b.area AS new_area, b.city AS source_city, 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(a.lng)) / 2), 2)))) AS distance_m
    FROM known a JOIN known b ON NOT a.usable AND b.usable
    WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL AND b.lat IS NOT NULL AND b.lng IS NOT NULL
), nearest AS (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY distance_m, source_place_id) AS rn FROM pairs
)
SELECT k.place_id, k.area AS old_area, n.new_area,
    CASE WHEN coalesce(k.city, '') = '' THEN coalesce(n.source_city, k.city) ELSE k.city END AS city,
    n.source_place_id, n.distance_m
FROM known k LEFT JOIN (SELECT * FROM nearest WHERE rn = 1) n USING (place_id) WHERE NOT k.usable
