WITH trimmed AS (SELECT trim(COLUMNS(* EXCLUDE (data_processed_at)), ' '), data_processed_at FROM budget_bronze),
cells AS (
    SELECT * EXCLUDE (budg_fy, budg_fy_month, budg_quantity, budg_gifts, budg_ye_gifts, budg_revenue, budg_cost,
                      budg_ye_revenue),
           try_cast(regexp_extract(COLUMNS(['budg_fy', 'budg_fy_month', 'budg_quantity', 'budg_gifts',
                                            'budg_ye_gifts']),
                                   '^([+-]?\d{1,15})(\.\d+)?$', 1) AS BIGINT),
           try_cast(regexp_extract(COLUMNS(['budg_revenue', 'budg_cost', 'budg_ye_revenue']),
                                   '^[+-]?\d{1,15}(\.\d+)?$') AS DOUBLE)
    FROM trimmed
)
SELECT client, budg_type, budg_fy, budg_fy_qtr, budg_fy_month, budg_campaign_code, budg_campaign_name,
       budg_campaign_group, budg_channel, budg_program,
       try_strptime(regexp_extract(budg_mail_date, '^(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})'), ['%Y-%m-%d', '%m/%d/%Y'])
           AS budg_mail_date,
       budg_quantity, budg_gifts, budg_revenue, budg_cost, budg_ye_gifts, budg_ye_revenue, budg_client_campcode,
       coalesce(data_processed_at, TIMESTAMP '2025-04-01') AS data_processed_at
FROM cells
