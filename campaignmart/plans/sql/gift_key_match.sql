WITH gifts AS (
    SELECT gift_bronze_sk, client, fy, max(year(gift_date)) OVER (PARTITION BY client) AS last_year,
           coalesce(trim(COLUMNS(['source_code', 'campaign_name', 'campaign_code']), ' '), '')
    FROM dated
),
offers AS (
    SELECT DISTINCT client, concat(upper(client), '_sc_', source_code) AS offered,
           coalesce(trim(COLUMNS(['source_code', 'campaign_name', 'campaign_code']), ' '), '')
    FROM sourcecode_bronze
)
SELECT gift_bronze_sk, client,
       coalesce(offered, if(fy <= last_year, upper(client) || '_unsourced_FY' || fy, NULL)) AS sc_key_curated,
       CASE WHEN g.campaign_name = o.campaign_name AND g.campaign_code = o.campaign_code THEN 'code_name_campaign'
            WHEN g.campaign_name = o.campaign_name THEN 'code_name' WHEN offered IS NOT NULL THEN 'code'
            WHEN fy <= last_year THEN 'fiscal_year' ELSE 'none' END AS match_method
FROM gifts g LEFT JOIN offers o USING (client, source_code)
QUALIFY row_number() OVER (PARTITION BY gift_bronze_sk ORDER BY length(match_method) DESC, offered) = 1
