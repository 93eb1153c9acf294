WITH scored AS (
    SELECT date_trunc('month', posted_at)::DATE AS month_start,
           coalesce(average_stars, mu) + coalesce(business.stars, mu) - mu AS raw_score,
           abs(review.stars - printf('%.2f', least(5, greatest(1, raw_score)))::DOUBLE) AS miss
    FROM dated_reviews AS review
    LEFT JOIN current_users USING (user_id)
    LEFT JOIN current_businesses AS business USING (business_id)
    JOIN global_mean_rating ON true
)
SELECT month_start, count(*) AS review_count, sqrt(avg(miss * miss)) AS rmse,
       count(*) FILTER (miss >= 2) AS large_errors
FROM scored GROUP BY month_start
