WITH known AS (
    SELECT 'user' AS kind, user_id AS entity_id FROM current_users
    UNION ALL
    SELECT 'business', business_id FROM current_businesses
), named AS (
    SELECT kind, entity_id, count(*) AS pair_rows
    FROM (SELECT unnest(['user', 'business']) AS kind, unnest([user_id, business_id]) AS entity_id
          FROM labelled_pairs)
    ANTI JOIN known USING (kind, entity_id)
    GROUP BY kind, entity_id
)
SELECT named.kind, named.entity_id, pair_rows, count(*) AS fitting_profiles,
       CASE WHEN count(*) = 1 THEN any_value(known.entity_id) END AS suggested_id
FROM named
JOIN known
    ON known.kind = named.kind
    AND lower(trim(known.entity_id, ' ')) = lower(trim(named.entity_id, ' '))
GROUP BY 1, 2, 3
