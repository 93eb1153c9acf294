SELECT attribute, (row_number() OVER (ORDER BY attribute) - 1)::INTEGER AS idx, business_count
FROM attribute_frequency
WHERE 100 * business_count >= 15 * (SELECT count(*) FROM business_profiles)
