WITH counted AS (
    SELECT pair_table AS table_name, count(*) AS total_rows, MAP {
        'null_id': count(*) FILTER (user_id IS NULL OR business_id IS NULL),
        'unrated': count(*) - count(label),
        'out_of_range': count(*) FILTER (label < 1 OR label > 5),
        'repeated_pair': count(user_id || business_id)
            - count(DISTINCT [user_id, business_id]) FILTER (user_id || business_id IS NOT NULL)
    } AS checks
    FROM labelled_pairs GROUP BY pair_table
    UNION ALL
    SELECT 'site_users', count(*), MAP {
        'incomplete': count(*) - (SELECT count(*) FROM complete_users),
        'replaced': (SELECT count(*) - count(DISTINCT user_id) FROM complete_users),
        'bad_date': count(*) - count(try_cast(member_since AS DATE))
            FILTER (regexp_full_match(member_since, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')),
        'not_a_list': count(*) - count(*)
            FILTER (try(json_type(elite)) = 'ARRAY' AND try(json_type(friends)) = 'ARRAY')
    }
    FROM site_users
    UNION ALL
    SELECT 'businesses', count(*), MAP {
        'incomplete': count(*) - (SELECT count(*) FROM complete_businesses),
        'replaced': (SELECT count(*) - count(DISTINCT business_id) FROM complete_businesses)
    }
    FROM businesses
    UNION ALL
    SELECT 'checkins', count(*), MAP {
        'incomplete': count(*) - (SELECT count(*) FROM complete_checkins),
        'replaced': (SELECT count(*) - count(DISTINCT business_id) FROM complete_checkins)
    }
    FROM checkins
    UNION ALL
    SELECT 'tips', count(*), MAP {'incomplete': count(*) - (SELECT count(*) FROM complete_tips)}
    FROM tips
)
SELECT table_name, unnest(map_keys(checks)) AS check_name,
       unnest(map_values(checks)) AS flagged_rows, total_rows
FROM counted
