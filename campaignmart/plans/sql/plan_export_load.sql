WITH dated AS (
    SELECT *, left(trim(cell['mail_date'], ' '), 10) AS day_text, trim(cell['quantity'], ' ') AS pieces,
           if(regexp_full_match(day_text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'),
              try_strptime(day_text, ['%Y-%m-%d', '%m/%d/%Y']), NULL) AS mail_date,
           year(mail_date) + if(first_month > 1 AND month(mail_date) >= first_month, 1, 0) AS fy
    FROM export_cells LEFT JOIN client_config USING (client) WHERE kind = 'plan'
)
SELECT line_no, client, cell['source_code'] AS source_code, cell['campaign_code'] AS campaign_code,
       cell['package_code'] AS package_code, cell['printer'] AS printer,
       if(regexp_full_match(pieces, '\d{1,15}|\d{1,3}(,\d{3}){1,4}'), try_cast(replace(pieces, ',', '') AS BIGINT), NULL)
           AS quantity,
       mail_date, fy, trim(cell['fy_sc'], ' ') AS fy_sc, trim(cell['fy_month_sc'], ' ') AS fy_month_sc,
       trim(cell['fy_quarter_sc'], ' ') AS fy_quarter_sc
FROM dated WHERE fy > 1900
