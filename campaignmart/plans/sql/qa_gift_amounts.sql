WITH staged AS (
    SELECT client, min(gift_date) AS window_start, max(gift_date) AS window_end,
           round_even(sum(gift_amount), 0)::DECIMAL(28,2) AS staged_total
    FROM newest WHERE gift_amount > 0 AND gift_date IS NOT NULL GROUP BY ALL
)
SELECT *, staged_total > loaded_total AS failed FROM (
    SELECT *, (SELECT round_even(coalesce(sum(gift_amount), 0), 0)::DECIMAL(28,2) FROM usable g
               WHERE g.client = s.client AND gift_date BETWEEN window_start AND window_end) AS loaded_total
    FROM staged s
)
