WITH exports AS (
    SELECT client, export_no, list_sort(list(DISTINCT [raw_header, type_name])) AS headers
    FROM typed_headers WHERE table_name = 'gift' GROUP BY ALL
),
reasons AS (
    SELECT c.client, CASE WHEN load_mode <> 'incremental' THEN 'configured' WHEN watermark_ts IS NULL THEN 'first_run'
                          WHEN a.headers IS DISTINCT FROM b.headers THEN 'schema_change' ELSE 'none' END AS reason
    FROM client_config c LEFT JOIN marks USING (client)
    LEFT JOIN exports a ON a.client = c.client AND a.export_no = 1
    LEFT JOIN exports b ON b.client = c.client AND b.export_no = 2
)
SELECT client, reason, if(reason = 'none', 'incremental', 'full') AS run_mode,
       coalesce(if(reason = 'none', unread, delivered), 0) AS rows_read, coalesce(records, 0) AS stored_rows
FROM reasons
LEFT JOIN (SELECT client, count(*) AS unread FROM batch GROUP BY ALL) USING (client)
LEFT JOIN (
    SELECT client, count(*) AS delivered, count(DISTINCT gift_bronze_sk) AS records FROM gift_bronze GROUP BY ALL
) USING (client)
