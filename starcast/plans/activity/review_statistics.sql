SELECT business_id,
       count(*) AS review_count,
       count(DISTINCT user_id) AS reviewer_count,
       avg(stars) FILTER (isfinite(stars)) AS mean_stars,
       stddev_pop(stars) FILTER (isfinite(stars)) AS stddev_stars,
       avg(length(text)) AS avg_length,
       sum(coalesce(useful, 0) + coalesce(funny, 0) + coalesce(cool, 0))::BIGINT AS total_votes,
       max(posted_at)::DATE AS last_review_date
FROM (SELECT DISTINCT * FROM reviews) GROUP BY business_id
