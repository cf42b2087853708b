WITH passed AS (
    SELECT gift_bronze_sk, delivered_id IS NOT NULL
           AND gift_bronze_sk < max(gift_bronze_sk) OVER (PARTITION BY client, delivered_id) AS outranked
    FROM identified ANTI JOIN suppressed USING (gift_bronze_sk)
),
judged AS (
    SELECT client, gift_amount, CASE
        WHEN row_number() OVER (PARTITION BY gift_bronze_sk, update_ts) > 1 THEN 'repeat'
        WHEN rank() OVER (PARTITION BY gift_bronze_sk ORDER BY update_ts DESC NULLS LAST) > 1 THEN 'superseded'
        WHEN outranked IS NULL THEN 'suppressed'
        WHEN outranked THEN 'duplicate_id'
        WHEN coalesce(gift_amount, 0) = 0 THEN 'no_amount'
        WHEN gift_date IS NULL OR gift_date::DATE = DATE '1970-01-01' THEN 'no_date'
        WHEN coalesce(regexp_replace(donor_id, '\.0$', ''), '') IN ('nan', 'None', '') THEN 'no_donor'
        ELSE 'loaded' END AS outcome
    FROM gift_bronze LEFT JOIN passed USING (gift_bronze_sk)
)
SELECT client, outcome, count(*) AS row_count, coalesce(sum(gift_amount), 0)::DECIMAL(28,2) AS amount
FROM judged GROUP BY ALL
