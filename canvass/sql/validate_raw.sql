SELECT 'raw_places' AS "table", 'row_count' AS "check", CAST(count(*) AS DOUBLE) AS value,
    CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS outcome FROM landed_places
UNION ALL
SELECT 'raw_places', 'freshness', date_diff('microsecond', max(CAST(ingested_at AS TIMESTAMP)), TIMESTAMP '2027-01-01 00:00:00') / 3600000000.0,
    CASE WHEN date_diff('microsecond', max(CAST(ingested_at AS TIMESTAMP)), TIMESTAMP '2027-01-01 00:00:00') / 3600000000.0 < 24 THEN 'pass' ELSE 'fail' END
FROM landed_places
UNION ALL
SELECT 'raw_places', 'missing_ingested_at', CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS DOUBLE),
    CASE WHEN count(*) FILTER (WHERE ingested_at IS NULL) = 0 THEN 'pass' ELSE 'fail' END FROM landed_places
