SELECT line_no, asked.user_id, asked.business_id,
       count(likes) AS user_tip_count,
       count(DISTINCT tip.business_id) AS user_tipped_businesses,
       count(*) FILTER (tip.business_id = asked.business_id) AS pair_tip_count,
       coalesce(sum(likes) FILTER (tip.business_id = asked.business_id), 0)::BIGINT
           AS pair_tip_likes,
       (max(posted_at) FILTER (tip.business_id = asked.business_id))::DATE AS pair_last_tip_date
FROM test_pairs AS asked LEFT JOIN complete_tips AS tip ON tip.user_id = asked.user_id
GROUP BY 1, 2, 3
