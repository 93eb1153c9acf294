SELECT attribute, count(*) AS business_count,
       count(*) / (SELECT count(*) FROM business_profiles) AS share
FROM attribute_entries GROUP BY attribute
