SELECT DISTINCT review_id, user_id, business_id, stars, posted_at
FROM reviews WHERE posted_at IS NOT NULL AND isfinite(stars)
