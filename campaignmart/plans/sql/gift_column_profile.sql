SELECT client, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
       count(*) FILTER (cell IN ('nan', 'None', '')) AS sentinel_rows, count(*) FILTER (cell = '<NA>') AS na_rows,
       count(*) FILTER (cell LIKE '%.0') AS dot_zero_rows, max(length(cell))::INT AS max_length,
       count(cell) = 0 AS all_null
FROM gift_bronze UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    gift_id, gift_id_alt, donor_id, source_code, campaign_code, campaign_name, package_id, list_code, gift_type,
    gift_channel, donor_type, state, zip_code, gift_note))
GROUP BY client, column_name
