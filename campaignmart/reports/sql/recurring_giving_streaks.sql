WITH paid AS (
    SELECT client, donor_id, date_trunc('month', gift_date)::DATE AS m, count(*) AS n, sum(gift_amount) AS total
    FROM positive WHERE is_recurring GROUP BY ALL
),
breaks AS (
    SELECT *, max(m) OVER (PARTITION BY client) AS latest,
           if(date_diff('month', lag(m) OVER (PARTITION BY client, donor_id ORDER BY m), m) = 1, 0, 1) AS starts
    FROM paid
)
SELECT client, donor_id, min(m) AS start_month, max(m) AS end_month, count(*)::INT AS months, sum(n)::BIGINT AS gifts,
       sum(total)::DECIMAL(28,2) AS gift_total, date_diff('month', max(m), latest) <= 1 AS active
FROM (SELECT *, sum(starts) OVER (PARTITION BY client, donor_id ORDER BY m) AS streak FROM breaks)
GROUP BY client, donor_id, streak, latest
