-- uses: archive, cells
WITH past AS (
    SELECT f.business_type, g.lat, g.lng, max(json_array_length(f.body)) AS found
    FROM file_state f JOIN grid g USING (cell_id) WHERE f.state <> 'bad'
    GROUP BY f.cell_id, f.business_type, g.lat, g.lng
), pending AS (
    SELECT * FROM req r
    WHERE NOT EXISTS (SELECT 1 FROM archive_files f WHERE f.cell_id = r.cell_id AND f.business_type = r.business_type)
), near AS (
    SELECT a.cell_id, a.business_type, count(*) AS neighbours, avg(b.found) AS nearby
    FROM pending a JOIN past b USING (business_type)
    WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(a.lng)) / 2), 2)))) <= 1000.0
    GROUP BY 1, 2
), expected AS (
    SELECT p.cell_id, p.business_type, coalesce(n.neighbours, 0) AS neighbours,
        coalesce(n.nearby, (SELECT avg(found) FROM past WHERE past.business_type = p.business_type)) AS expected_places
    FROM pending p LEFT JOIN near n USING (cell_id, business_type)
)
SELECT row_number() OVER (ORDER BY expected_places DESC NULLS LAST, cell_id, business_type) AS rank, *
FROM expected
