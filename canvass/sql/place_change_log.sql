-- uses: leads
WITH r AS (SELECT * FROM stg_raw WHERE place_id IS NOT NULL AND ingested_at IS NOT NULL),
per AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY place_id, ingested_at ORDER BY raw_data ASC NULLS LAST) AS rn FROM r)
    WHERE rn = 1
), seq AS (
    SELECT place_id, ingested_at, rating, review_count, business_status, phone_clean,
        lag(rating) OVER w AS p_rating, lag(review_count) OVER w AS p_review_count,
        lag(business_status) OVER w AS p_business_status, lag(phone_clean) OVER w AS p_phone_clean,
        row_number() OVER w AS n
    FROM per WINDOW w AS (PARTITION BY place_id ORDER BY ingested_at)
)
SELECT place_id, ingested_at AS changed_at, 'rating' AS field, CAST(p_rating AS VARCHAR) AS old_value, CAST(rating AS VARCHAR) AS new_value
FROM seq WHERE n > 1 AND p_rating IS DISTINCT FROM rating
UNION ALL
SELECT place_id, ingested_at, 'review_count', CAST(p_review_count AS VARCHAR), CAST(review_count AS VARCHAR)
FROM seq WHERE n > 1 AND p_review_count IS DISTINCT FROM review_count
UNION ALL
SELECT place_id, ingested_at, 'business_status', p_business_status, business_status
FROM seq WHERE n > 1 AND p_business_status IS DISTINCT FROM business_status
UNION ALL
SELECT place_id, ingested_at, 'phone_clean', p_phone_clean, phone_clean
FROM seq WHERE n > 1 AND p_phone_clean IS DISTINCT FROM phone_clean
