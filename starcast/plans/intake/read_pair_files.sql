WITH split AS (
    SELECT line_no, file_name, raw_line,
           list_transform(regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1),
                          lambda text: nullif(regexp_replace(text, '^"(.*)"$', '\1'), '')) AS fields
    FROM csv_lines
), headed AS (
    SELECT *, first(fields) OVER in_file AS header
    FROM split
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1 AND trim(raw_line, ' ') != ''
), named AS (
    SELECT line_no, file_name, list_has_all(header, ['user_id', 'business_id']) AS readable,
           if(readable, fields[list_position(header, 'user_id')], NULL) AS user_id,
           if(readable, fields[list_position(header, 'business_id')], NULL) AS business_id,
           if(readable, fields[list_position(header, 'stars')], NULL) AS stars
    FROM headed
)
SELECT line_no, file_name, user_id, business_id,
       CASE WHEN isfinite(try_cast(stars AS DOUBLE)) THEN stars::DOUBLE END AS label,
       CASE WHEN NOT readable THEN 'bad_header' WHEN stars IS NULL THEN 'unlabelled'
            WHEN label IS NULL THEN 'bad_label' ELSE 'labelled' END AS status
FROM named
