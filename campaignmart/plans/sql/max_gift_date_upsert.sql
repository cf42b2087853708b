WITH seen AS (
    FROM gift_bronze JOIN marks USING (client) WHERE update_ts <= watermark_ts
    QUALIFY row_number() OVER (PARTITION BY gift_bronze_sk ORDER BY update_ts DESC) = 1
),
earlier AS (
    SELECT client, max(gift_date) AS previous_date FROM seen
    WHERE regexp_replace(donor_id, '\.0$', '') NOT IN ('nan', 'None', '') AND gift_amount <> 0
      AND gift_date::DATE <> DATE '1970-01-01'
    GROUP BY ALL
)
SELECT client, previous_date, coalesce(latest, previous_date) AS max_gift_date,
       CASE WHEN previous_date IS NULL THEN 'inserted' WHEN latest <> previous_date THEN 'updated' ELSE 'kept' END
           AS change_kind
FROM earlier FULL JOIN (SELECT client, max(gift_date) AS latest FROM usable GROUP BY ALL) USING (client)
