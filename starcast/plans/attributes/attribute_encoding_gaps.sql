SELECT attribute,
       if(kind = 'nested' OR content LIKE '{%', '<nested>', content) AS raw_value,
       count(*) AS business_count,
       count(*) / any_value(word.business_count) AS share
FROM business_profiles
JOIN parsed_attributes USING (attributes)
JOIN attribute_vocabulary AS word USING (attribute)
WHERE kind = 'nested'
   OR (kind = 'string' AND NOT regexp_full_match(content, '[0-9]+') AND lower(content) NOT IN
       ('true', 'yes', 'free', 'full_bar', 'beer_and_wine', 'false', 'no', 'none'))
GROUP BY 1, 2
