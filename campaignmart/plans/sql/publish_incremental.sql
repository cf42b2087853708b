WITH published_marks AS (SELECT client, watermark_ts FROM load_watermarks WHERE load_stage = 'curated_gift'),
earlier AS (
    SELECT DISTINCT gift_bronze_sk, true AS was_published
    FROM gift_bronze LEFT JOIN published_marks USING (client) WHERE update_ts IS NULL OR update_ts <= watermark_ts
),
loaded AS (FROM newest ANTI JOIN gift_deletes USING (gift_bronze_sk) LEFT JOIN published_marks USING (client))
SELECT gift_bronze_sk,
       CASE WHEN client IS NULL THEN 'deleted' WHEN was_published IS NULL THEN 'inserted'
            WHEN watermark_ts IS NULL OR update_ts > watermark_ts THEN 'updated' ELSE 'kept' END AS change_kind,
       client, gift_amount, update_ts
FROM loaded FULL JOIN earlier USING (gift_bronze_sk)
