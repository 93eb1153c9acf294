SELECT review_id, user_id, business_id, stars AS label,
       count(stars) OVER of_user AS user_prior_count,
       avg(stars) OVER of_user AS user_prior_mean,
       count(stars) OVER of_business AS business_prior_count,
       avg(stars) OVER of_business AS business_prior_mean,
       (SELECT count(*) FROM complete_tips AS tip
        WHERE tip.business_id = review.business_id AND tip.posted_at < review.posted_at)
           AS business_prior_tips
FROM dated_reviews AS review
WINDOW of_user AS (
           PARTITION BY user_id ORDER BY epoch_us(posted_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_business AS (
           PARTITION BY business_id ORDER BY epoch_us(posted_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
