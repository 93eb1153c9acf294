-- The last value of each top-level field, for the lines that are JSON objects.
SELECT line_no, member.key AS field, member.type AS json_type, member.value
FROM json_lines, json_each(if(try(json_type(raw_line)) = 'OBJECT', raw_line, '{}')) AS member
QUALIFY member.id = max(member.id) OVER (PARTITION BY line_no, member.key)
