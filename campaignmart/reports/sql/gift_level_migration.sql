WITH years AS (
    SELECT *, list_max([bound FOR bound IN level_bounds IF bound <= largest]) AS reached
    FROM (
        SELECT client, donor_id, fy, max(gift_amount) AS largest, sum(gift_amount) AS total FROM positive GROUP BY ALL
    ) LEFT JOIN client_config USING (client)
)
SELECT y.client, y.fy, p.reached AS prior_level, y.reached AS gift_level, count(*) AS donors,
       count(*) FILTER (y.largest > p.largest) AS upgraded, count(*) FILTER (y.largest < p.largest) AS downgraded,
       sum(y.total - p.total)::DECIMAL(28,2) AS revenue_change
FROM years y JOIN years p ON p.client = y.client AND p.donor_id = y.donor_id AND p.fy = y.fy - 1
GROUP BY ALL
