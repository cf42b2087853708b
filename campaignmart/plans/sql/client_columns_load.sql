WITH distinct_lines AS (
    SELECT *, coalesce(known_id, '_' || line_no) AS gift_id FROM imported_gifts
    QUALIFY known_id IS NOT NULL OR line_no = max(line_no) OVER (PARTITION BY file_id, cells)
),
latest AS (
    SELECT *, regexp_replace(cell['donor_id'], '\.0$', '') AS donor_id, cell['fund'] AS fund, cell['state'] AS state,
           cell['gift_type'] AS gift_type, cell['donor_type'] AS donor_type
    FROM distinct_lines
    QUALIFY row_number() OVER (PARTITION BY client, gift_id ORDER BY update_ts DESC NULLS LAST, line_no DESC) = 1
),
unsuppressed AS (
    SELECT client, gift_id, gift_date, gift_amount,
           nullif(nullif(nullif(COLUMNS(['donor_id', 'fund', 'state', 'gift_type', 'donor_type']), 'nan'), 'None'), '')
    FROM latest g
    WHERE NOT EXISTS (
        FROM gift_rules r
        WHERE r.client = g.client AND rule_kind = 'suppress' AND match_value = g.cell[column_name]
          AND column_name IN ('gift_type', 'gift_channel', 'donor_type')
    )
),
loaded AS (
    SELECT * FROM unsuppressed WHERE donor_id IS NOT NULL AND gift_amount <> 0 AND gift_date::DATE <> DATE '1970-01-01'
)
SELECT client, gift_id, donor_id, gift_date, gift_amount, fund,
       if(list_contains(file_health_columns, 'Region'), region_name, NULL) AS region,
       first_value(fund) OVER history AS join_fund, first_value(gift_type) OVER history AS join_gift_type,
       count(DISTINCT (donor_id, donor_type)) OVER own = count(DISTINCT donor_id) OVER own AS published
FROM loaded LEFT JOIN client_config USING (client) LEFT JOIN state_regions USING (state)
WINDOW own AS (PARTITION BY client),
       history AS (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC, gift_id)
