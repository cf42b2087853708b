WITH years AS (
    SELECT client, donor_id, fy, count(*) AS gifts, sum(gift_amount) AS total,
           min(fy) OVER (PARTITION BY client, donor_id) AS join_fy, max(fy) OVER (PARTITION BY client) AS latest_fy
    FROM positive GROUP BY client, donor_id, fy
)
SELECT client, fy,
       CASE WHEN total IS NULL THEN 'lapsed' WHEN prior_total IS NOT NULL THEN 'retained' WHEN fy = join_fy THEN 'new'
            ELSE 'reactivated' END AS status,
       count(*) AS donors, coalesce(sum(gifts), 0)::BIGINT AS gifts, coalesce(sum(total), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(prior_total), 0)::DECIMAL(28,2) AS prior_revenue
FROM years FULL JOIN (
    SELECT client, donor_id, fy + 1 AS fy, total AS prior_total FROM years y WHERE y.fy < latest_fy
) USING (client, donor_id, fy)
GROUP BY ALL
