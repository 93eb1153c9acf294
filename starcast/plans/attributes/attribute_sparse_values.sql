SELECT business_id, idx, attribute, encoded
FROM attribute_entries JOIN attribute_vocabulary USING (attribute)
WHERE encoded != 0
