SELECT *,
       CASE WHEN NOT delivered THEN 'kept'
            WHEN count(*) OVER (PARTITION BY business_id) = 2 THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM (SELECT false AS delivered, * FROM business_profiles
      UNION ALL
      SELECT true, * FROM delivered_businesses)
QUALIFY delivered = max(delivered) OVER (PARTITION BY business_id)
