-- uses: leads, cells
WITH pl AS (
    SELECT place_id, business_type, latitude, longitude, review_count FROM latest
    WHERE place_id IS NOT NULL AND business_type IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
    SELECT r.cell_id, r.business_type, p.place_id, p.review_count,
        2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin((radians(p.latitude) - radians(r.lat)) / 2), 2)
            + cos(radians(r.lat)) * cos(radians(p.latitude)) * pow(sin((radians(p.longitude) - radians(r.lng)) / 2), 2)))) AS distance_m
    FROM req r JOIN pl p ON p.business_type = r.business_type
), m AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY cell_id, business_type
                ORDER BY review_count DESC NULLS LAST, place_id) AS INTEGER) AS rank,
        count(*) OVER (PARTITION BY cell_id, business_type) AS match_count
    FROM pairs WHERE distance_m <= 500.0
)
SELECT cell_id, business_type, place_id, rank, distance_m, match_count FROM m WHERE rank <= 20
