SELECT client, campaign_code, date_trunc('week', gift_date)::DATE AS week_start, count(*) AS gifts,
       sum(gift_amount)::DECIMAL(28,2) AS revenue
FROM usable GROUP BY ALL
