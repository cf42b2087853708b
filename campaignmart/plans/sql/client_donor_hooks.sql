WITH donors AS (
    SELECT client, donor_id, count(*) AS gifts, sum(gift_amount)::DECIMAL(28,2) AS gift_total,
           max(gift_amount) AS largest, min(gift_date)::DATE AS first_day, max(gift_date)::DATE AS last_day,
           max(max(gift_date)::DATE) OVER (PARTITION BY client) AS today
    FROM usable GROUP BY client, donor_id
)
SELECT d.client, donor_id, gifts, gift_total,
       CASE WHEN c.client IS NULL THEN NULL WHEN today - first_day < 365 THEN 'new'
            WHEN today - last_day < 365 THEN 'active' WHEN today - last_day < 730 THEN 'lapsing'
            ELSE 'lapsed' END AS donor_segment,
       list_max([bound FOR bound IN level_bounds IF bound <= largest]) AS donor_level,
       if(c.client IS NOT NULL AND coalesce(len(level_bounds), 0) = 0,
          'Hook donor_level failed: ValueError: the client has no gift levels', NULL) AS hook_warning
FROM donors d LEFT JOIN client_config c ON c.client = d.client
