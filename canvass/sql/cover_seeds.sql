WITH f AS (
    SELECT seed_name, CAST(rings AS BIGINT) AS k,
        6371008.8 * cos(radians(11.0)) * (radians(lng) - radians(73.5)) AS x,
        6371008.8 * (radians(lat) - radians(11.0)) AS y
    FROM search_seeds
), g AS (
    SELECT *, (sqrt(3.0) / 3.0 * x - y / 3.0) / 461.0 AS qf, (2.0 / 3.0 * y) / 461.0 AS rf FROM f
), h AS (
    SELECT *, -qf - rf AS sf, floor(qf + 0.5) AS qi, floor(rf + 0.5) AS ri, floor(-qf - rf + 0.5) AS si FROM g
), c AS (
    SELECT seed_name, k,
        CAST(CASE WHEN abs(qi - qf) > abs(ri - rf) AND abs(qi - qf) > abs(si - sf) THEN -ri - si ELSE qi END AS BIGINT) AS q0,
        CAST(CASE WHEN abs(qi - qf) > abs(ri - rf) AND abs(qi - qf) > abs(si - sf) THEN ri
                  WHEN abs(ri - rf) > abs(si - sf) THEN -qi - si ELSE ri END AS BIGINT) AS r0
    FROM h
), d AS (
    SELECT *, unnest(range(-k, k + 1)) AS dq FROM c
), e AS (
    SELECT *, unnest(range(greatest(-k, -dq - k), least(k, -dq + k) + 1)) AS dr FROM d
), cells AS (
    SELECT q0 + dq AS q, r0 + dr AS r, count(DISTINCT seed_name) AS n_seeds FROM e GROUP BY 1, 2
)
SELECT CAST(q AS VARCHAR) || ':' || CAST(r AS VARCHAR) AS cell_id,
    11.0 + degrees(1.5 * 461.0 * r / 6371008.8) AS lat,
    73.5 + degrees(461.0 * sqrt(3.0) * (q + r / 2.0) / (6371008.8 * cos(radians(11.0)))) AS lng,
    n_seeds
FROM cells
