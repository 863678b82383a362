-- uses: leads
SELECT DISTINCT address, area, city, state, CAST(len(string_split(address, ',')) AS INTEGER) AS parts
FROM stg_raw WHERE address IS NOT NULL
