SELECT c.client, count(t.gift_bronze_sk) AS gifts, coalesce(sum(gift_amount), 0)::DECIMAL(28,2) AS gift_total,
       max(gift_date) AS max_gift_date, count(DISTINCT donor_id) AS donors,
       count(DISTINCT (donor_id, donor_type)) FILTER (donor_id IS NOT NULL) AS donor_rows,
       (SELECT count(*) FROM budget_bronze b WHERE b.client = c.client) AS budget_rows,
       donor_rows = donors AS published, if(published, gifts, 0) AS published_gifts
FROM client_config c LEFT JOIN transactions t ON t.client = c.client
GROUP BY c.client
