WITH mentions AS (
    SELECT pair_table AS source, user_id, business_id FROM labelled_pairs
    UNION ALL SELECT 'tips', user_id, business_id FROM tips
    UNION ALL SELECT 'photos', NULL, business_id FROM photos
    UNION ALL SELECT 'checkins', NULL, business_id FROM checkins
), strangers AS (
    SELECT 'user' AS kind, user_id AS entity_id, source,
           user_id IN (SELECT user_id FROM site_users) AS was_rejected
    FROM mentions WHERE user_id NOT IN (SELECT user_id FROM current_users)
    UNION ALL
    SELECT 'business', business_id, source, business_id IN (SELECT business_id FROM businesses)
    FROM mentions WHERE business_id NOT IN (SELECT business_id FROM current_businesses)
)
SELECT kind, entity_id,
       count(*) FILTER (source = 'train_pairs') AS train_rows,
       count(*) FILTER (source = 'test_pairs') AS test_rows,
       count(*) FILTER (source = 'tips') AS tip_rows,
       count(*) FILTER (source = 'photos') AS photo_rows,
       count(*) FILTER (source = 'checkins') AS checkin_rows,
       was_rejected
FROM strangers WHERE entity_id IS NOT NULL GROUP BY kind, entity_id, was_rejected
