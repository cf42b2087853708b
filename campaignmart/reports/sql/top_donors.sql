WITH years AS (
    SELECT client, fy, donor_id, count(*) AS gifts, sum(gift_amount)::DECIMAL(28,2) AS total FROM usable GROUP BY ALL
)
SELECT y.client, y.fy, (row_number() OVER (PARTITION BY y.client, y.fy ORDER BY y.total DESC, y.donor_id))::INT
           AS donor_rank,
       y.donor_id, y.gifts, y.total AS gift_total, p.total AS prior_total
FROM years y LEFT JOIN years p ON p.client = y.client AND p.donor_id = y.donor_id AND p.fy = y.fy - 1
WHERE y.total > 0 QUALIFY donor_rank <= 100
