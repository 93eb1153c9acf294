SELECT attribute, business_count, (SELECT count(*) FROM business_profiles) AS profile_count, idx
FROM attribute_frequency LEFT JOIN attribute_vocabulary USING (attribute, business_count)
