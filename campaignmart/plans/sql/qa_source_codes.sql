WITH counted AS (
    SELECT client, source_code_processing,
           (SELECT count(*) FROM placeholder_years y WHERE y.client = c.client) AS placeholders,
           (SELECT count(DISTINCT source_code) FROM plan_rows p
            WHERE p.client = c.client AND fy > 1900 AND source_code <> '') AS listed,
           (SELECT count(DISTINCT source_code) FROM dated g
            WHERE g.client = c.client AND source_code NOT IN ('nan', 'None', '')) AS carried
    FROM client_config c
)
SELECT *, measure = 0 AS failed FROM (
    SELECT client, 'Placeholders populated' AS check_name, 'error' AS check_level, placeholders AS measure FROM counted
    UNION ALL
    SELECT client, 'Source Codes populated', 'error', placeholders + listed FROM counted
    UNION ALL
    SELECT client, 'Source Codes Processed', 'warning', carried FROM counted WHERE source_code_processing
)
