WITH RECURSIVE links AS (
    SELECT user_id, friend_id FROM listed_friends
    UNION
    SELECT friend_id, user_id FROM listed_friends
), nodes AS (
    SELECT user_id, if(review_count >= 10, average_stars, NULL) AS anchor,
           (SELECT mu FROM global_mean_rating) AS mu
    FROM current_users FULL JOIN (SELECT DISTINCT user_id FROM links) USING (user_id)
), steps AS (
    SELECT 0 AS step, user_id, anchor, 0::BIGINT AS link_count, 0::BIGINT AS anchor_links,
           coalesce(anchor, mu) AS prior_stars
    FROM nodes
    UNION ALL
    SELECT own.step + 1, own.user_id, own.anchor, count(friend_id), count(friend.anchor),
           coalesce(own.anchor,
                    (mu + coalesce(sum(friend.prior_stars), 0)) / (1 + count(friend_id)))
    FROM steps AS own
    JOIN nodes ON nodes.user_id = own.user_id
    LEFT JOIN links ON links.user_id = own.user_id
    LEFT JOIN steps AS friend ON friend.user_id = friend_id
    WHERE own.step < 10
    GROUP BY own.step, own.user_id, own.anchor, mu
)
SELECT user_id, link_count, anchor_links, prior_stars FROM steps WHERE step = 10 AND anchor IS NULL
