WITH donors AS (
    SELECT client, count(*) FILTER (donor_id IS NULL) AS unnamed, count(*) AS n, count(DISTINCT [donor_id]) AS ids
    FROM (SELECT DISTINCT client, donor_id, donor_type FROM cleaned) GROUP BY ALL
),
givers AS (
    SELECT client, count(DISTINCT [donor_id]) AS giver_ids
    FROM cleaned ANTI JOIN gift_deletes USING (gift_bronze_sk) GROUP BY ALL
)
SELECT *, measure <> 0 AS failed FROM (
    SELECT client, unnest(['Missing donor_ids', 'Duplicated donor_ids', 'Donor_id counts match Gift']) AS check_name,
           unnest(['warning', 'error', 'error']) AS check_level,
           unnest([unnamed, n - ids, ids - coalesce(giver_ids, 0)]) AS measure
    FROM donors LEFT JOIN givers USING (client)
)
