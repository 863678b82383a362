-- uses: leads
WITH r AS (SELECT * FROM stg_raw WHERE place_id IS NOT NULL AND ingested_at IS NOT NULL),
f AS (
    SELECT * FROM (SELECT place_id, ingested_at, business_type,
        row_number() OVER (PARTITION BY place_id ORDER BY ingested_at, raw_data ASC NULLS LAST) AS rn FROM r)
    WHERE rn = 1
), d AS (
    SELECT CAST(ingested_at AS DATE) AS load_date, business_type, count(*) AS new_places FROM f GROUP BY 1, 2
), t AS (
    SELECT load_date, sum(n) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM (SELECT load_date, sum(new_places) AS n FROM d GROUP BY 1)
)
SELECT d.load_date, d.business_type, d.new_places, CAST(t.cum AS BIGINT) AS cumulative_places
FROM d JOIN t USING (load_date)
