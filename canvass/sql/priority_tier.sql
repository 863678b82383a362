-- uses: leads
SELECT rating, review_count,
    CASE WHEN rating IS NULL OR review_count < 10 THEN 'LOW'
         WHEN rating >= 4.2 AND review_count >= 300 THEN 'HIGH'
         WHEN rating >= 4.0 AND review_count >= 10 THEN 'MEDIUM'
         WHEN rating >= 3.5 AND review_count >= 50 THEN 'MEDIUM'
         ELSE 'LOW' END AS priority_tier,
    count(*) AS documents
FROM docs GROUP BY rating, review_count
