-- uses: leads
SELECT DISTINCT address,
    trim(regexp_replace(trim(p2, ' '), ' [0-9]{6}$', ''), ' ') AS state
FROM parts WHERE address IS NOT NULL
