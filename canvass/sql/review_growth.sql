-- uses: archive
SELECT a.place_id, a.first_date, a.last_date, f.reviews AS first_reviews, l.reviews AS last_reviews,
    30.0 * (l.reviews - f.reviews) / (a.last_date - a.first_date) AS reviews_per_30_days
FROM (SELECT place_id, min(run_date) AS first_date, max(run_date) AS last_date FROM adocs
      WHERE place_id IS NOT NULL AND review_count IS NOT NULL GROUP BY place_id) a
JOIN (SELECT place_id, run_date, max(review_count) AS reviews FROM adocs GROUP BY ALL) f
    ON f.place_id = a.place_id AND f.run_date = a.first_date
JOIN (SELECT place_id, run_date, max(review_count) AS reviews FROM adocs GROUP BY ALL) l
    ON l.place_id = a.place_id AND l.run_date = a.last_date
WHERE a.first_date < a.last_date
