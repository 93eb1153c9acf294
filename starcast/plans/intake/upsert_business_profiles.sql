SELECT business_id, review_count, stars, is_open, count(attribute) AS attribute_count, outcome
FROM merged_businesses LEFT JOIN parsed_attributes USING (attributes)
GROUP BY ALL
