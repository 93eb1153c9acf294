WITH known AS (
    SELECT 'user_profiles' AS lookup, user_id AS id FROM current_users
    UNION ALL SELECT 'business_profiles', business_id FROM business_profiles
    UNION ALL SELECT 'checkin_summary', business_id FROM checkin_summary
    UNION ALL SELECT 'photo_counts', business_id FROM photo_counts
    UNION ALL SELECT 'tip_statistics', business_id FROM tip_statistics
), asked AS (
    SELECT pair_table,
           unnest(['user_profiles', 'business_profiles', 'checkin_summary', 'photo_counts',
                   'tip_statistics']) AS lookup,
           unnest([user_id, business_id, business_id, business_id, business_id]) AS id
    FROM labelled_pairs
)
SELECT pair_table, asked.lookup,
       count(known.id) AS matched_pairs,
       count(*) - count(asked.id) AS null_id_pairs,
       count(asked.id) - count(known.id) AS unmatched_pairs,
       count(DISTINCT asked.id) - count(DISTINCT known.id) AS unmatched_ids
FROM asked LEFT JOIN known ON known.lookup = asked.lookup AND known.id = asked.id
GROUP BY pair_table, asked.lookup
