-- The entries of every attribute text that a stored or delivered business has.
WITH texts AS (
    SELECT attributes FROM business_profiles UNION SELECT attributes FROM delivered_businesses
), respelled AS (
    SELECT attributes,
           CASE try(json_type(attributes))
               WHEN 'OBJECT' THEN attributes
               WHEN 'VARCHAR' THEN array_to_string(list_transform(
                   regexp_extract_all(attributes ->> '$',
                                      $$u?'(?:[^'\\]|\\.)*'|u?"(?:[^"\\]|\\.)*"|[\w.+-]+|\S$$),
                   lambda token: CASE
                       WHEN regexp_matches(token, $$^u?'.$$)
                           THEN to_json(replace(ltrim(token, 'u')[2:-2], $$\'$$, $$'$$))::VARCHAR
                       WHEN regexp_matches(token, '^u?".') THEN ltrim(token, 'u')
                       WHEN token IN ('True', 'False') THEN lower(token)
                       WHEN token = 'None' THEN 'null'
                       WHEN regexp_matches(token, '^[A-Za-z_]') THEN '?'
                       ELSE token END), ' ')
           END AS bag
    FROM texts
), entries AS (
    SELECT attributes, entry.key AS attribute,
           CASE WHEN entry.type IN ('OBJECT', 'ARRAY') THEN 'nested'
                WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BOOLEAN', 'NULL') THEN lower(entry.type)
                ELSE 'number' END AS kind,
           entry.value ->> '$' AS content
    FROM respelled, json_each(if(try(json_type(bag)) = 'OBJECT', bag, '{}')) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY attributes, entry.key)
)
SELECT *,
       CASE WHEN kind = 'number' OR (kind = 'string' AND regexp_full_match(content, '[0-9]+'))
                THEN content::DOUBLE
            WHEN lower(content) IN ('true', 'yes', 'free', 'full_bar', 'beer_and_wine') THEN 1
            ELSE 0 END AS encoded
FROM entries
