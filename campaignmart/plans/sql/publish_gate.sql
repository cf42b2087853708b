WITH latest AS (FROM qa_log QUALIFY run_ts = max(run_ts) OVER (PARTITION BY client)),
scopes AS (
    SELECT client, 'source_code' AS scope, ['Source Code'] AS datasets, force_publish AS forced,
           (SELECT count(*) FROM sourcecode_bronze p WHERE p.client = c.client) AS waiting
    FROM client_config c
    UNION ALL
    SELECT client, 'gift', ['Gift', 'Donor', 'Source Code'], false,
           (SELECT count(*) FROM newest g WHERE g.client = c.client)
    FROM client_config c
)
SELECT s.client, scope, count(*) FILTER (failed AND check_level = 'warning') AS warnings,
       count(*) FILTER (failed AND check_level = 'error') AS errors, errors = 0 OR forced AS published,
       if(published, waiting, 0) AS published_rows
FROM scopes s LEFT JOIN latest l ON l.client = s.client AND list_contains(s.datasets, l.dataset)
GROUP BY s.client, scope, forced, waiting
