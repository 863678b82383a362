grid AS (
    SELECT cell_id, any_value(lat) AS lat, any_value(lng) AS lng FROM grid_cells GROUP BY cell_id
),
req AS (
    SELECT cell_id, lat, lng, t.business_type
    FROM grid, (VALUES ('restaurant'), ('catering_service'), ('hostel'), ('grocery_store')) AS t(business_type)
)
