-- uses: leads
WITH RECURSIVE l AS (
    SELECT place_id, phone_clean, lower(trim(name, ' ')) AS nm, latitude, longitude FROM leads WHERE place_id IS NOT NULL
), e AS (
    SELECT a.place_id AS s, b.place_id AS t FROM l a JOIN l b
      ON a.phone_clean = b.phone_clean AND a.phone_clean <> '' AND a.place_id <> b.place_id
    UNION
    SELECT a.place_id, b.place_id FROM l a JOIN l b
      ON a.nm = b.nm AND a.nm <> '' AND a.place_id <> b.place_id
    WHERE 2 * 6371008.8 * asin(sqrt(least(1.0,
            pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) <= 50.0
), reach(s, t) AS (
    SELECT DISTINCT s, s FROM e
    UNION
    SELECT reach.s, e.t FROM reach JOIN e ON e.s = reach.t
), comp AS (
    SELECT s AS place_id, min(t) AS cluster_id FROM reach GROUP BY s
)
SELECT place_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
