-- uses: leads
SELECT DISTINCT address, pincode FROM stg_raw WHERE address IS NOT NULL
