SELECT client, settled_id AS gift_id, gift_bronze_sk, gift_amount,
       CASE WHEN delivered_id IS NULL THEN 'assigned' WHEN g.gift_id = delivered_id THEN 'own' ELSE 'twin' END
           AS id_origin,
       count(*) OVER same_id AS records, arg_max(campaign_name, gift_bronze_sk) OVER same_id AS campaign_name
FROM identified g WINDOW same_id AS (PARTITION BY client, settled_id)
QUALIFY gift_bronze_sk = max(gift_bronze_sk) OVER same_id
