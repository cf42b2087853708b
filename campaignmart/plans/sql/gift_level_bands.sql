SELECT gift_bronze_sk, client, donor_id, gift_level,
       first_value(gift_level) OVER (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC) AS join_level
FROM (
    SELECT *, list_max([bound FOR bound IN level_bounds IF bound <= gift_amount]) AS gift_level
    FROM usable LEFT JOIN client_config USING (client)
)
