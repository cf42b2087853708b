SELECT client, 'Transactions.parquet volume' AS check_name, 'gift_date' AS column_name, 'error' AS check_level,
       count(gift_date) AS measure, false AS failed
FROM newest GROUP BY client
UNION ALL
SELECT client, 'IDs Present', name, 'warning', count(*) FILTER (coalesce(id, '') IN ('nan', 'None', '')) AS n, n > 0
FROM (SELECT client, unnest(['donor_id', 'gift_id']) AS name, unnest([donor_id, gift_id]) AS id FROM newest)
GROUP BY client, name
