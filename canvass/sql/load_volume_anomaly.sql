WITH v AS (
    SELECT CAST(ingested_at AS TIMESTAMP) AS ingested_at, count(*) AS "rows"
    FROM landed_places WHERE ingested_at IS NOT NULL GROUP BY 1
), w AS (
    SELECT ingested_at, "rows",
        count("rows") OVER h AS history_loads,
        median(CAST("rows" AS DOUBLE)) OVER h AS baseline_median,
        mad(CAST("rows" AS DOUBLE)) OVER h AS baseline_mad
    FROM v WINDOW h AS (ORDER BY ingested_at ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), s AS (
    SELECT *, 0.6745 * ("rows" - baseline_median) / greatest(baseline_mad, baseline_median * 0.02, 1.0) AS score FROM w
)
SELECT ingested_at, "rows", history_loads, baseline_median, baseline_mad, score,
    CASE WHEN history_loads >= 5 AND abs(score) >= 3.5 AND score > 0 THEN 'spike'
         WHEN history_loads >= 5 AND abs(score) >= 3.5 AND score < 0 THEN 'drop'
         ELSE 'normal' END AS flag
FROM s
