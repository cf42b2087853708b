WITH seen AS (
    SELECT * REPLACE (regexp_replace(donor_id, '\.0$', '') AS donor_id)
    FROM gift_bronze LEFT JOIN marks USING (client) WHERE update_ts IS NULL OR update_ts <= watermark_ts
    QUALIFY row_number() OVER (PARTITION BY gift_bronze_sk ORDER BY update_ts DESC NULLS LAST) = 1
),
earlier AS (
    SELECT client, donor_id, (count(*), sum(gift_amount), min(gift_date), max(gift_date)) AS totals
    FROM seen WHERE donor_id NOT IN ('nan', 'None', '') AND gift_amount <> 0 AND gift_date::DATE <> DATE '1970-01-01'
    GROUP BY ALL
),
later AS (
    SELECT client, donor_id, count(*) AS gifts, sum(gift_amount)::DECIMAL(28,2) AS gift_total,
           min(gift_date) AS first_gift_date, max(gift_date) AS last_gift_date
    FROM unremoved GROUP BY ALL
)
SELECT * EXCLUDE (totals),
       CASE WHEN gifts IS NULL THEN 'deleted' WHEN totals IS NULL THEN 'inserted'
            WHEN totals = (gifts, gift_total, first_gift_date, last_gift_date) THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM later FULL JOIN earlier USING (client, donor_id)
