-- One row per example and feature.
WITH vectors AS (
    SELECT pair_table, line_no, label,
           [*COLUMNS('^[ub]_')] AS described,
           [*COLUMNS('^(checkin|photo|tip)_')] AS visited,
           described || attribute_values || visited AS vector,
           ['u_average_stars', 'u_review_count', 'u_fans', 'u_funny', 'u_cool', 'u_useful',
            'u_elite_years', 'u_tenure_days', 'u_compliment_funny', 'u_compliment_cool',
            'u_compliment_photos', 'u_compliment_writer', 'u_compliment_hot', 'u_compliment_note',
            'u_friend_count', 'u_log_tenure', 'u_reviews_per_day', 'u_fans_per_review',
            'u_useful_per_review', 'b_review_count', 'b_stars', 'b_is_open']
           || (SELECT coalesce(list('attr_' || attribute ORDER BY idx), [])
               FROM attribute_vocabulary)
           || ['checkin_total', 'checkin_avg', 'checkin_total_per_review', 'checkin_total_per_star',
               'checkin_avg_per_review', 'checkin_avg_per_star', 'photo_count', 'tip_count',
               'tip_avg_likes', 'tip_total_likes', 'tip_avg_length', 'tip_unique_users'] AS names
    FROM pair_features
    WHERE pair_table = 'test_pairs' OR label IS NOT NULL
)
SELECT pair_table, line_no, label, (generate_subscripts(vector, 1) - 1)::INTEGER AS idx,
       unnest(names) AS feature, unnest(vector) AS value
FROM vectors
