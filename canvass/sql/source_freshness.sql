SELECT last_loaded, age_hours,
    CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours < 24 THEN 'pass' WHEN age_hours < 48 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT max(CAST(ingested_at AS TIMESTAMP)) AS last_loaded,
        date_diff('microsecond', max(CAST(ingested_at AS TIMESTAMP)), TIMESTAMP '2027-01-01 00:00:00') / 3600000000.0 AS age_hours
      FROM landed_places)
