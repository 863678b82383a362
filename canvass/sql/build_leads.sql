-- uses: leads
SELECT * FROM leads
