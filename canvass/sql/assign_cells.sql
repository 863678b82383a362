-- uses: leads
WITH pts AS (
    SELECT DISTINCT place_id, latitude, longitude FROM docs
    WHERE place_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), f AS (
    SELECT *,
        6371008.8 * cos(radians(11.0)) * (radians(longitude) - radians(73.5)) AS x,
        6371008.8 * (radians(latitude) - radians(11.0)) AS y
    FROM pts
), g AS (
    SELECT *, (sqrt(3.0) / 3.0 * x - y / 3.0) / 461.0 AS qf, (2.0 / 3.0 * y) / 461.0 AS rf FROM f
), h AS (
    SELECT *, -qf - rf AS sf, floor(qf + 0.5) AS qi, floor(rf + 0.5) AS ri, floor(-qf - rf + 0.5) AS si FROM g
), c AS (
    SELECT place_id, latitude, longitude,
        CAST(CASE WHEN abs(qi - qf) > abs(ri - rf) AND abs(qi - qf) > abs(si - sf) THEN -ri - si ELSE qi END AS BIGINT) AS q,
        CAST(CASE WHEN abs(qi - qf) > abs(ri - rf) AND abs(qi - qf) > abs(si - sf) THEN ri
                  WHEN abs(ri - rf) > abs(si - sf) THEN -qi - si ELSE ri END AS BIGINT) AS r
    FROM h
)
SELECT place_id, latitude, longitude, q, r, CAST(q AS VARCHAR) || ':' || CAST(r AS VARCHAR) AS cell_id FROM c
