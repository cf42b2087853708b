SELECT (4 - bit_count(grouping(client, fy, gift_channel, state)))::INT AS depth, client, fy, gift_channel, state,
       count(*) AS gifts, count(DISTINCT (client, donor_id)) AS donors, sum(gift_amount)::DECIMAL(28,2) AS revenue
FROM usable GROUP BY ROLLUP (client, fy, gift_channel, state) HAVING count(*) > 0
