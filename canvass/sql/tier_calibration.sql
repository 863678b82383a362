-- uses: leads
SELECT CAST(0.25 AS DOUBLE) AS p, quantile_cont(rating, 0.25) AS rating_pct,
    quantile_cont(CAST(review_count AS DOUBLE), 0.25) AS reviews_pct,
    count(rating) AS n_rating, count(review_count) AS n_reviews FROM leads
UNION ALL
SELECT CAST(0.5 AS DOUBLE) AS p, quantile_cont(rating, 0.5) AS rating_pct,
    quantile_cont(CAST(review_count AS DOUBLE), 0.5) AS reviews_pct,
    count(rating) AS n_rating, count(review_count) AS n_reviews FROM leads
UNION ALL
SELECT CAST(0.6 AS DOUBLE) AS p, quantile_cont(rating, 0.6) AS rating_pct,
    quantile_cont(CAST(review_count AS DOUBLE), 0.6) AS reviews_pct,
    count(rating) AS n_rating, count(review_count) AS n_reviews FROM leads
UNION ALL
SELECT CAST(0.75 AS DOUBLE) AS p, quantile_cont(rating, 0.75) AS rating_pct,
    quantile_cont(CAST(review_count AS DOUBLE), 0.75) AS reviews_pct,
    count(rating) AS n_rating, count(review_count) AS n_reviews FROM leads
UNION ALL
SELECT CAST(0.9 AS DOUBLE) AS p, quantile_cont(rating, 0.9) AS rating_pct,
    quantile_cont(CAST(review_count AS DOUBLE), 0.9) AS reviews_pct,
    count(rating) AS n_rating, count(review_count) AS n_reviews FROM leads
