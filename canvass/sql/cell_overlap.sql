-- uses: archive
WITH d AS (
    SELECT cell_id, place_id FROM adocs WHERE place_id IS NOT NULL AND cell_id IS NOT NULL
), pc AS (
    SELECT DISTINCT cell_id, place_id FROM d
), spread AS (
    SELECT place_id, count(*) AS n FROM pc GROUP BY place_id
)
SELECT c.cell_id, c.documents, s.distinct_places, s.shared_places,
    ((2000 * s.shared_places + s.distinct_places) // (2 * s.distinct_places)) / 10.0 AS overlap_pct
FROM (SELECT cell_id, count(*) AS documents FROM d GROUP BY cell_id) c
JOIN (SELECT pc.cell_id, count(*) AS distinct_places, count(*) FILTER (WHERE sp.n > 1) AS shared_places
      FROM pc JOIN spread sp USING (place_id) GROUP BY pc.cell_id) s USING (cell_id)
