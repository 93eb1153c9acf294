SELECT business_id, attribute, kind, encoded
FROM business_profiles JOIN parsed_attributes USING (attributes)
