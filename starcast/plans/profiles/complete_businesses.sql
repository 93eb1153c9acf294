SELECT * FROM businesses
WHERE review_count IS NOT NULL AND isfinite(stars) AND is_open IS NOT NULL
