SELECT *, CASE WHEN campaign_code GLOB 'DM*[RE]' THEN 'Renewal' WHEN campaign_code GLOB 'DM*L' THEN 'Lapsed'
               WHEN campaign_code GLOB 'DM*A' THEN 'ACQ' WHEN campaign_code GLOB 'SO*[SRW]' THEN 'Leadership'
               WHEN campaign_code GLOB 'CR*[TF]' OR campaign_code GLOB 'CRD*' THEN 'Corporate' END AS report_channel
FROM (
    SELECT sourcecode_bronze_sk, client, coalesce(campaign_code, campaign_code_alt) AS campaign_code
    FROM sourcecode_bronze
)
