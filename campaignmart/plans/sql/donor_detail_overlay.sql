WITH ends AS (
    SELECT client, donor_id, first([donor_type, state, zip_code] ORDER BY gift_date, gift_bronze_sk) AS base,
           last([donor_type, state, zip_code] ORDER BY gift_date, gift_bronze_sk) AS newer
    FROM usable GROUP BY ALL
)
SELECT client, donor_id, coalesce(newer[1], base[1]) AS donor_type, coalesce(newer[2], base[2]) AS state,
       coalesce(newer[3], base[3]) AS zip_code,
       len([i FOR i IN [1, 2, 3] IF newer[i] IS NOT NULL AND newer[i] IS DISTINCT FROM base[i]])::INT AS changed_fields
FROM ends
