-- uses: leads
SELECT * FROM stg
