-- uses: leads
SELECT area, count(*) AS est_leads FROM leads WHERE area IS NOT NULL
GROUP BY area ORDER BY est_leads DESC, area ASC LIMIT 20
