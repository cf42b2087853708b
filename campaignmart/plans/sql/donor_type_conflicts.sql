WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY client, donor_id ORDER BY gift_date DESC, gift_bronze_sk DESC) AS from_end
    FROM usable
)
SELECT client, donor_id, donor_type, count(*) AS gifts, min(gift_date) AS first_gift_date,
       max(gift_date) AS last_gift_date, min(from_end) = 1 AS is_latest
FROM placed GROUP BY client, donor_id, donor_type
QUALIFY count(*) OVER (PARTITION BY client, donor_id) > 1
