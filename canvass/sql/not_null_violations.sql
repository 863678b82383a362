SELECT raw_data, CAST(ingested_at AS TIMESTAMP) AS ingested_at, 'raw_data' AS rule FROM landed_places WHERE raw_data IS NULL
UNION ALL
SELECT raw_data, CAST(ingested_at AS TIMESTAMP), 'ingested_at' FROM landed_places WHERE ingested_at IS NULL
