WITH v AS (
    SELECT area_name, ring, len(ring) AS n, unnest(range(1, len(ring) + 1)) AS i FROM survey_areas
), edges AS (
    SELECT area_name, ring[i].lng AS ax, ring[i].lat AS ay,
        ring[CASE WHEN i = n THEN 1 ELSE i + 1 END].lng AS bx,
        ring[CASE WHEN i = n THEN 1 ELSE i + 1 END].lat AS by_
    FROM v
), box AS (
    SELECT area_name,
        6371008.8 * cos(radians(11.0)) * (radians(min(ax)) - radians(73.5)) AS x0,
        6371008.8 * cos(radians(11.0)) * (radians(max(ax)) - radians(73.5)) AS x1,
        6371008.8 * (radians(min(ay)) - radians(11.0)) AS y0,
        6371008.8 * (radians(max(ay)) - radians(11.0)) AS y1
    FROM edges GROUP BY area_name
), rows_ AS (
    SELECT *, unnest(range(CAST(floor(y0 / (1.5 * 461.0)) AS BIGINT) - 1,
                           CAST(ceil(y1 / (1.5 * 461.0)) AS BIGINT) + 2)) AS r FROM box
), cand AS (
    SELECT area_name, r, unnest(range(CAST(floor(x0 / (461.0 * sqrt(3.0)) - r / 2.0) AS BIGINT) - 1,
                                     CAST(ceil(x1 / (461.0 * sqrt(3.0)) - r / 2.0) AS BIGINT) + 2)) AS q FROM rows_
), centred AS (
    SELECT area_name, q, r,
        11.0 + degrees(1.5 * 461.0 * r / 6371008.8) AS lat,
        73.5 + degrees(461.0 * sqrt(3.0) * (q + r / 2.0) / (6371008.8 * cos(radians(11.0)))) AS lng
    FROM cand
), hits AS (
    SELECT c.area_name, c.q, c.r, c.lat, c.lng,
        count(*) FILTER (WHERE (e.ay > c.lat) <> (e.by_ > c.lat)
            AND c.lng < (e.bx - e.ax) * (c.lat - e.ay) / (e.by_ - e.ay) + e.ax) AS crossings
    FROM centred c JOIN edges e USING (area_name)
    GROUP BY c.area_name, c.q, c.r, c.lat, c.lng
)
SELECT area_name, CAST(q AS VARCHAR) || ':' || CAST(r AS VARCHAR) AS cell_id, lat, lng FROM hits WHERE crossings % 2 = 1
