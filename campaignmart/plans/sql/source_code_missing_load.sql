WITH unlisted AS (
    SELECT * REPLACE (nullif(nullif(source_code, ''), 'NONE') AS source_code)
    FROM dated ANTI JOIN sourcecode_bronze USING (client, source_code)
),
mailings AS (
    SELECT DISTINCT client, source_code, campaign_code, campaign_name, first_month, min(gift_date) OVER (
        PARTITION BY client, coalesce(source_code, campaign_name) || '_' || fy) AS mail_date
    FROM unlisted
)
SELECT * EXCLUDE (first_month), year(mail_date) + if(first_month > 1 AND month(mail_date) >= first_month, 1, 0) AS fy,
       upper(client) || coalesce('-' || campaign_code || '-' || campaign_name, '-' || campaign_code,
                                 '-CN ' || campaign_name, '-' || source_code, '') || '-MD_FY' || fy AS client_campaign,
       row_number() OVER (PARTITION BY client ORDER BY source_code NULLS FIRST, campaign_code NULLS FIRST,
                                                       campaign_name NULLS FIRST, mail_date) AS source_code_key
FROM mailings
