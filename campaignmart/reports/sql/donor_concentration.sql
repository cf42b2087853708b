WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client ORDER BY total DESC, donor_id) AS r,
           count(*) OVER (PARTITION BY client) AS n
    FROM (SELECT client, donor_id, sum(gift_amount)::DECIMAL(28,2) AS total FROM positive GROUP BY ALL)
),
bands AS (
    SELECT client, ceil(100 * r / n)::INT AS percent_band, count(*) AS donors, sum(total)::DECIMAL(28,2) AS revenue,
           min(total) AS smallest_total
    FROM ranked GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (PARTITION BY client ORDER BY percent_band))::DOUBLE
          / (sum(revenue) OVER (PARTITION BY client))::DOUBLE AS cumulative_share
FROM bands
