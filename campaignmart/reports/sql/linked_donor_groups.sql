WITH RECURSIVE carried AS (
    SELECT DISTINCT client, gift_bronze_sk, regexp_replace(donor_id, '\.0$', '') AS id
    FROM gift_bronze WHERE id NOT IN ('nan', 'None', '')
),
links AS (
    SELECT DISTINCT client, a.id, b.id AS other FROM carried a JOIN carried b USING (client, gift_bronze_sk)
    WHERE a.id <> b.id
),
reach AS (
    SELECT client, id, id AS other FROM links
    UNION
    SELECT r.client, r.id, l.other FROM reach r JOIN links l ON l.client = r.client AND l.id = r.other
)
SELECT client, id AS donor_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
