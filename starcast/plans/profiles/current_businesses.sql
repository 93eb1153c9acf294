SELECT * FROM complete_businesses
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
