SELECT gift_bronze_sk, client, donor_id, gift_id AS gift_id_bkup, first_gift_date,
       if(records > 1, 'Multi', 'Single') AS donor_group, if(ids > 1, 'Multi', 'Single') AS gift_history
FROM usable JOIN (
    SELECT client, donor_id, min(gift_date) AS first_gift_date, count(*) AS records,
           count(DISTINCT gift_id) + count(*) - count(gift_id) AS ids
    FROM usable GROUP BY ALL
) USING (client, donor_id)
