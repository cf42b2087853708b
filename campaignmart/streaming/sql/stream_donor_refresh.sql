SELECT client, donor_id, count(*) AS gifts, sum(gift_amount)::DECIMAL(28,2) AS gift_total,
       max(gift_amount) AS max_gift_amount, min(gift_date) AS first_gift_date, max(gift_date) AS last_gift_date
FROM usable GROUP BY ALL
