SELECT * EXCLUDE (delivered, line_no),
       CASE WHEN NOT delivered THEN 'kept'
            WHEN count(*) OVER (PARTITION BY user_id) = 2 THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM described_users
QUALIFY delivered = max(delivered) OVER (PARTITION BY user_id)
