WITH gifts AS (
    SELECT *, (month(gift_date) - if(first_month BETWEEN 1 AND 12, first_month, 1) + 12) % 12 + 1 AS own_month,
           unnest(generate_series(1, 12))::INT AS fiscal_month
    FROM usable
),
totals AS (
    SELECT client, fy, fiscal_month, sum(if(own_month = fiscal_month, gift_amount, 0))::DECIMAL(28,2) AS revenue,
           sum(if(own_month <= fiscal_month, gift_amount, 0))::DECIMAL(28,2) AS ytd_revenue,
           count(DISTINCT donor_id) FILTER (own_month <= fiscal_month) AS ytd_donors
    FROM gifts GROUP BY ALL
)
SELECT t.*, p.ytd_revenue AS prior_ytd_revenue, p.ytd_donors AS prior_ytd_donors
FROM totals t LEFT JOIN totals p ON p.client = t.client AND p.fy = t.fy - 1 AND p.fiscal_month = t.fiscal_month
