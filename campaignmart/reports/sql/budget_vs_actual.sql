WITH planned AS (
    SELECT trim(client, ' ') AS client, coalesce(trim(budg_campaign_code, ' '), '') AS campaign_code, count(*) AS lines,
           sum(try_cast(regexp_extract(trim(budg_revenue, ' '), '^[+-]?\d{1,15}(\.\d+)?$') AS DECIMAL(28,2))) AS total
    FROM budget_bronze WHERE trim(budg_type, ' ') = 'Original' GROUP BY ALL
),
received AS (
    SELECT client, coalesce(trim(campaign_code, ' '), '') AS campaign_code, count(*) AS n, sum(gift_amount) AS total
    FROM usable GROUP BY ALL
)
SELECT client, campaign_code, coalesce(lines, 0) AS budget_lines, coalesce(n, 0) AS gifts,
       p.total::DECIMAL(28,2) AS budget_revenue, coalesce(r.total, 0)::DECIMAL(28,2) AS actual_revenue,
       (actual_revenue - budget_revenue)::DECIMAL(28,2) AS variance,
       actual_revenue::DOUBLE / nullif(budget_revenue, 0)::DOUBLE AS attainment
FROM planned p FULL JOIN received r USING (client, campaign_code)
