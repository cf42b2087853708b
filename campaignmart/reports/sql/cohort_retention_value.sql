WITH gifts AS (
    SELECT *, min(fy) OVER (PARTITION BY client, donor_id) AS join_fy, max(fy) OVER (PARTITION BY client) AS latest_fy
    FROM positive
)
SELECT client, join_fy, years_since, count(DISTINCT donor_id) AS cohort_donors,
       count(DISTINCT donor_id) FILTER (fy = join_fy + years_since) AS active_donors,
       sum(if(fy = join_fy + years_since, gift_amount, 0))::DECIMAL(28,2) AS revenue,
       active_donors / cohort_donors AS retention,
       sum(if(fy <= join_fy + years_since, gift_amount, 0))::DOUBLE / cohort_donors AS value_per_donor
FROM (SELECT *, unnest(generate_series(0, latest_fy - join_fy))::INT AS years_since FROM gifts)
GROUP BY client, join_fy, years_since
