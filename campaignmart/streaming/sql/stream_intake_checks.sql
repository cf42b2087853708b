SELECT client, update_ts::DATE AS load_day, count(*) AS versions,
       count(*) FILTER (gift_date::DATE <> DATE '1970-01-01') AS dated,
       count(*) FILTER (coalesce(donor_id, '') IN ('nan', 'None', '')) AS missing_donor_ids,
       count(*) FILTER (coalesce(gift_id, '') IN ('nan', 'None', '')) AS missing_gift_ids,
       missing_donor_ids + missing_gift_ids > 0 AS warning
FROM (SELECT DISTINCT * FROM gift_bronze) GROUP BY client, load_day
