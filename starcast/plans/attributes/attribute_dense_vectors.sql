SELECT profile.business_id,
       coalesce(list(coalesce(encoded, 0) ORDER BY idx) FILTER (idx IS NOT NULL), [])
           AS attribute_values
FROM business_profiles AS profile
LEFT JOIN attribute_vocabulary AS word ON true
LEFT JOIN attribute_entries AS entry
    ON entry.business_id = profile.business_id AND entry.attribute = word.attribute
GROUP BY profile.business_id
