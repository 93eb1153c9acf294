SELECT business_id,
       count(*) AS tip_count,
       avg(likes) AS tip_avg_likes,
       sum(likes)::BIGINT AS tip_total_likes,
       avg(length(text)) AS tip_avg_length,
       count(DISTINCT [user_id]) AS tip_unique_users
FROM complete_tips GROUP BY business_id
