WITH levelled AS (
    SELECT g.*, file_health_columns AS wanted,
           list_max([bound FOR bound IN level_bounds IF bound <= gift_amount]) AS reached
    FROM usable g LEFT JOIN client_config USING (client)
),
described AS (
    SELECT *, count(*) OVER donor AS records, min(fy) OVER donor AS first_fy,
           count(DISTINCT coalesce('id ' || gift_id, 'key ' || gift_bronze_sk)) OVER donor AS ids,
           first_value(reached) OVER (donor ORDER BY gift_date, gift_amount DESC) AS first_reached
    FROM levelled WINDOW donor AS (PARTITION BY client, donor_id)
)
SELECT gift_bronze_sk, client, donor_id, if(records > 1, 'Multi', 'Single') AS donor_group, reached AS gift_level,
       month(gift_date)::INT AS gift_month, if(ids > 1, 'Multi', 'Single') AS gift_history,
       CASE WHEN gift_amount < 0 THEN 'Reversal' WHEN gift_amount >= 10000 THEN 'Major' ELSE 'Regular' END
           AS gift_amount_flag,
       first_reached AS join_level, gift_channel, donor_type,
       if(list_contains(wanted, 'Region'), region_name, NULL) AS region,
       if(list_contains(wanted, 'JoinFiscalYear'), first_fy, NULL) AS join_fy
FROM described LEFT JOIN state_regions USING (state)
