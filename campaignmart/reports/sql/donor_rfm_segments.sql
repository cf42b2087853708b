WITH donors AS (
    SELECT client, donor_id,
           (max(max(gift_date)::DATE) OVER (PARTITION BY client) - max(gift_date)::DATE)::INT AS recency_days,
           count(*) AS gifts, sum(gift_amount)::DECIMAL(28,2) AS gift_total, count(*) OVER (PARTITION BY client) AS n
    FROM positive GROUP BY client, donor_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (PARTITION BY client ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (PARTITION BY client ORDER BY gifts) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (PARTITION BY client ORDER BY gift_total) - 1) // n)::INT AS m_score,
       concat(r_score, f_score, m_score) AS segment
FROM donors
