WITH updates AS (SELECT client, count(*) AS n, max(update_ts) AS latest FROM batch GROUP BY ALL),
deletes AS (
    SELECT client, count(DISTINCT gift_bronze_sk) AS n, max(d.delete_ts) AS latest
    FROM gift_bronze JOIN gift_deletes d USING (gift_bronze_sk) LEFT JOIN marks m USING (client)
    WHERE m.delete_ts IS NULL OR d.delete_ts > m.delete_ts GROUP BY ALL
)
SELECT client, coalesce(u.n, 0) AS batch_rows, coalesce(d.n, 0) AS deleted_keys,
       greatest(m.watermark_ts, u.latest) AS watermark_ts, greatest(m.delete_ts, d.latest) AS delete_ts
FROM (SELECT client FROM gift_bronze UNION SELECT client FROM marks)
LEFT JOIN marks m USING (client) LEFT JOIN updates u USING (client) LEFT JOIN deletes d USING (client)
