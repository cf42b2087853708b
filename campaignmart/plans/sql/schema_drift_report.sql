WITH firsts AS (
    FROM typed_headers
    QUALIFY row_number() OVER (PARTITION BY client, table_name, export_no, raw_header ORDER BY column_no) = 1
)
SELECT client, table_name, raw_header,
       CASE WHEN a.type_name IS NULL THEN 'added' WHEN b.type_name IS NULL THEN 'removed' ELSE 'retyped' END
           AS change_kind,
       a.type_name AS old_type, b.type_name AS new_type
FROM (FROM firsts WHERE export_no = 1) a
FULL JOIN (FROM firsts WHERE export_no = 2) b USING (client, table_name, raw_header)
WHERE a.type_name IS DISTINCT FROM b.type_name
