SELECT DISTINCT * FROM (SELECT client, unnest(file_health_columns) AS column_name FROM client_config)
WHERE column_name NOT IN ('EndofRptPeriod', 'calcDate')
