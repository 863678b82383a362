-- uses: archive
WITH runs AS (
    SELECT cell_id, business_type, count(*) AS runs, bool_or(json_array_length(body) = 20) AS capped
    FROM file_state WHERE state <> 'bad' GROUP BY 1, 2
), looks AS (
    SELECT file_cell_id AS cell_id, file_business_type AS business_type, place_id, count(DISTINCT path) AS n
    FROM adocs WHERE place_id IS NOT NULL GROUP BY 1, 2, 3
), seen AS (
    SELECT r.cell_id, r.business_type, r.runs, count(l.place_id) AS seen_places,
        count(*) FILTER (WHERE n = 1) AS seen_once, count(*) FILTER (WHERE n = 2) AS seen_twice
    FROM runs r LEFT JOIN looks l USING (cell_id, business_type)
    WHERE r.runs >= 2 AND r.capped GROUP BY 1, 2, 3
)
SELECT *, (runs - 1) / runs * seen_once * (seen_once - 1) / (2 * (seen_twice + 1)) AS hidden_places FROM seen
