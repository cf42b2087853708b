SELECT gift_bronze_sk, client, gift_id, donor_id, gift_date, gift_amount, month(gift_date) AS gift_month,
       year(gift_date) AS gift_cy, fy AS gift_fy
FROM transactions
