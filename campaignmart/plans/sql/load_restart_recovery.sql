SELECT client, donor_id, count(*) AS gifts, sum(gift_amount)::DECIMAL(28,2) AS gift_total,
       max(gift_date) AS last_gift_date
FROM unremoved GROUP BY ALL
