WITH steps AS (
    SELECT *, CASE table_name WHEN 'budget' THEN trim(raw_header, ' ')
                              WHEN 'sourcecode' THEN replace(raw_header, ' ', '') ELSE raw_header END AS spaced,
           regexp_replace(spaced, '(.)([A-Z][a-z]+)', '\1_\2', 'g') AS words,
           lower(regexp_replace(words, '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS lowered,
           regexp_replace(replace(lowered, '#', 'nmb'), '[[:punct:] ·]', '_', 'g') AS plain,
           rtrim(replace(plain, '__', '_'), '_') AS column_name
    FROM export_headers
)
SELECT client, table_name, export_no, column_no, column_name,
       (row_number() OVER (PARTITION BY client, table_name, export_no, column_name ORDER BY column_no))::INT
           AS merge_rank
FROM steps
