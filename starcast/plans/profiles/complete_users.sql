SELECT * FROM site_users
WHERE isfinite(average_stars)
  AND list_count([review_count, fans, funny, cool, useful, compliment_funny, compliment_cool,
                  compliment_photos, compliment_writer, compliment_hot, compliment_note]) = 11
