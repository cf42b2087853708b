WITH calendar AS (
    SELECT client, unnest(generate_series(date_trunc('month', min(gift_date)), max(gift_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM positive GROUP BY client
),
donors AS (
    SELECT client, (date_trunc('month', gift_date) + to_months(ahead))::DATE AS month_start, donor_id,
           count(*) FILTER (ahead < 12) AS recent, sum(gift_amount) FILTER (ahead < 12) AS total
    FROM (SELECT client, donor_id, gift_date, gift_amount, unnest(range(24))::INT AS ahead FROM positive) GROUP BY ALL
)
SELECT client, month_start, count(*) FILTER (recent > 0) AS active_12, count(donor_id) AS active_24,
       count(*) FILTER (recent > 1) AS multi_12, coalesce(sum(total), 0)::DECIMAL(28,2) AS revenue_12
FROM calendar LEFT JOIN donors USING (client, month_start) GROUP BY ALL
