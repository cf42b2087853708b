SELECT client, 'UNSOURCED-FY' || y AS source_code, 'UNSOURCED-FY' || y AS campaign_code,
       'Unsourced FY' || y AS campaign_name, upper(client) || '-UNSOURCED-FY' || y AS client_campaign, fy,
       if(first_month BETWEEN 1 AND 12, make_date(fy, first_month, 1), NULL)::TIMESTAMP AS mail_date,
       concat(upper(client), '_unsourced_FY', fy) AS sc_key_curated,
       row_number() OVER (PARTITION BY client ORDER BY y) - 1 AS source_code_key
FROM (SELECT *, coalesce(fy::TEXT, 'XXXX') AS y FROM placeholder_years)
