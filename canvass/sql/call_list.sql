-- uses: leads
SELECT rank, name, area, city, business_type, phone, rating, review_count, priority_tier, website, google_maps_url
FROM calls
