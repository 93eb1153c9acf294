SELECT business_id, line_no, review_count, stars, is_open, attributes FROM current_businesses
