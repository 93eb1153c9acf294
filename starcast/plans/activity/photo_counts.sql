SELECT business_id, count(*) AS photo_count FROM photos GROUP BY business_id
