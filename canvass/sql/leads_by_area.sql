-- uses: leads
SELECT area, business_type,
    count(*) AS total_leads,
    count(phone_clean) AS leads_with_phone,
    count(*) - count(phone_clean) AS leads_without_phone,
    ((2000 * count(phone_clean) + count(*)) // (2 * count(*))) / 10.0 AS phone_coverage_pct,
    CASE WHEN count(rating) > 0 THEN
        ((200 * sum(CAST(round(rating * 1000000) AS HUGEINT)) + 1000000 * count(rating))
          // (2000000 * count(rating))) / 100.0 END AS avg_rating,
    CAST(CASE WHEN count(review_count) > 0 THEN
        (2 * sum(review_count) + count(review_count)) // (2 * count(review_count)) END AS BIGINT) AS avg_review_count
FROM leads GROUP BY area, business_type
