-- uses: archive
WITH ranked AS (
    SELECT *, written_at > TIMESTAMP '2026-07-01' AS is_new,
        row_number() OVER (PARTITION BY place_id, written_at > TIMESTAMP '2026-07-01'
                           ORDER BY written_at DESC, path, position) AS rn
    FROM adocs WHERE place_id IS NOT NULL
)
SELECT n.place_id, CASE WHEN o.place_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       n.path, o.path AS previous_path
FROM (SELECT * FROM ranked WHERE is_new AND rn = 1) n
LEFT JOIN (SELECT * FROM ranked WHERE NOT is_new AND rn = 1) o USING (place_id)
