-- uses: leads
SELECT row_number() OVER (ORDER BY total_leads DESC, area ASC NULLS LAST, business_type ASC NULLS LAST) AS position,
    area, business_type, total_leads
FROM (SELECT area, business_type, count(*) AS total_leads FROM leads GROUP BY area, business_type)
