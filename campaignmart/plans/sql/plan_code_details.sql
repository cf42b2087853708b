WITH named AS (
    SELECT sourcecode_bronze_sk, client, coalesce(source_code, source_code_alt) AS source_code,
           coalesce(campaign_code, campaign_code_alt) AS campaign_code, mail_day AS mail_date, fy,
           (latest::DATE - mail_day::DATE)::INT AS days_since_mail_date,
           coalesce(campaign_name, concat('FY', right(fy::TEXT, 2), '_', monthname(mail_day), '_', package_name))
               AS campaign_name,
           coalesce(data_processed_at, max(data_processed_at) OVER (PARTITION BY client), TIMESTAMP '2025-04-01')
               AS processed
    FROM plan_rows LEFT JOIN (SELECT client, max(gift_date) AS latest FROM gift_bronze GROUP BY ALL) USING (client)
    WHERE fy > 1900
)
SELECT * EXCLUDE (processed),
       regexp_replace(concat(upper(client), '-', campaign_code, '-', campaign_name), '-$', '') || '-MD_FY' || fy
           AS client_campaign,
       processed AS data_processed_at, date_trunc('second', processed) AS data_processed_at_og_sc
FROM named
