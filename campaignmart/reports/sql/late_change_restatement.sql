WITH versions AS (
    SELECT DISTINCT gift_bronze_sk, coalesce(update_ts, '-infinity') AS stamp, client, gift_date, gift_amount,
           date_trunc('month', gift_date)::DATE AS month_start, month_start + INTERVAL '1 month 10 days' AS closing
    FROM gift_bronze
),
judged AS (
    SELECT *,
           NOT EXISTS (FROM versions n WHERE n.gift_bronze_sk = v.gift_bronze_sk AND n.stamp > v.stamp) AS is_current,
           stamp < closing AND NOT EXISTS (
               FROM versions n WHERE n.gift_bronze_sk = v.gift_bronze_sk AND n.stamp > v.stamp AND n.stamp < v.closing
           ) AS at_close
    FROM versions v WHERE gift_amount <> 0 AND gift_date::DATE <> DATE '1970-01-01'
)
SELECT client, month_start, count(*) FILTER (at_close) AS closed_gifts,
       sum(if(at_close, gift_amount, 0))::DECIMAL(28,2) AS closed_total, count(*) FILTER (is_current) AS current_gifts,
       sum(if(is_current, gift_amount, 0))::DECIMAL(28,2) AS current_total,
       (current_total - closed_total)::DECIMAL(28,2) AS restated
FROM judged WHERE at_close OR is_current GROUP BY client, month_start
