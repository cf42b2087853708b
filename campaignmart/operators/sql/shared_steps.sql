-- Steps that the statements of the jobs build on.
WITH
-- Each record's newest version, with its client's calendar.
newest AS (
    SELECT g.*, coalesce(c.first_month, 1) AS first_month,
           (year(gift_date) + if(c.first_month > 1 AND month(gift_date) >= c.first_month, 1, 0))::INT AS fy
    FROM gift_bronze g LEFT JOIN client_config c USING (client)
    QUALIFY row_number() OVER (PARTITION BY gift_bronze_sk ORDER BY update_ts DESC NULLS LAST) = 1
),
dated AS (SELECT * FROM newest WHERE gift_date::DATE <> DATE '1970-01-01'),
cleaned AS (
    SELECT gift_bronze_sk, client, gift_date, gift_amount, is_recurring, data_processed_at, update_ts, first_month, fy,
           nullif(nullif(nullif(regexp_replace(donor_id, '\.0$', ''), 'nan'), 'None'), '') AS donor_id,
           nullif(nullif(nullif(COLUMNS(['gift_id', 'source_code', 'campaign_code', 'list_code', 'gift_channel',
                                         'donor_type', 'state', 'zip_code']), 'nan'), 'None'), '')
    FROM newest
),
usable AS (
    SELECT * FROM cleaned WHERE donor_id IS NOT NULL AND gift_amount <> 0 AND gift_date::DATE <> DATE '1970-01-01'
),
positive AS (SELECT * FROM usable WHERE gift_amount > 0),
rule_hits AS (
    SELECT g.gift_bronze_sk, r.rule_kind, r.rule_id, r.source_code
    FROM newest g JOIN gift_rules r USING (client)
    WHERE r.match_value = CASE r.column_name WHEN 'gift_type' THEN g.gift_type WHEN 'gift_channel' THEN g.gift_channel
                                             WHEN 'donor_type' THEN g.donor_type END
),
suppressed AS (SELECT DISTINCT gift_bronze_sk FROM rule_hits WHERE rule_kind = 'suppress'),
identified AS (
    SELECT *, nullif(nullif(nullif(if(gift_id <> 'nan', gift_id, gift_id_alt), 'nan'), 'None'), '') AS delivered_id,
           coalesce(delivered_id, '_' || gift_bronze_sk) AS settled_id
    FROM newest
),
transactions AS (
    SELECT u.* REPLACE (kept.settled_id AS gift_id)
    FROM usable u JOIN (
        SELECT settled_id, max(gift_bronze_sk) AS gift_bronze_sk
        FROM identified ANTI JOIN suppressed USING (gift_bronze_sk) GROUP BY client, settled_id
    ) kept USING (gift_bronze_sk)
),
-- The mail plan with its parsed mail day and that day's fiscal year.
plan_rows AS (
    SELECT p.*, left(trim(mail_date, ' '), 10) AS day_text,
           if(regexp_full_match(day_text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'),
              try_strptime(day_text, ['%Y-%m-%d', '%m/%d/%Y']), NULL) AS mail_day,
           year(mail_day) + if(c.first_month > 1 AND month(mail_day) >= c.first_month, 1, 0) AS fy
    FROM sourcecode_bronze p LEFT JOIN client_config c USING (client)
),
first_drops AS (
    SELECT * FROM sourcecode_bronze WHERE source_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client, source_code ORDER BY sourcecode_bronze_sk) = 1
),
campaign_starts AS (
    SELECT client, campaign_code, min(mail_day)::DATE AS start_date
    FROM plan_rows WHERE campaign_code IS NOT NULL AND year(mail_day) > 1900 GROUP BY ALL
),
placeholder_years AS (
    SELECT c.client, c.first_month,
           unnest(list_append(generate_series(coalesce(first_year, 2025) - 1, coalesce(last_year, 2025)), NULL)) AS fy
    FROM client_config c LEFT JOIN (
        SELECT client, min(year(gift_date)) AS first_year, max(year(gift_date)) AS last_year FROM dated GROUP BY ALL
    ) USING (client)
),
marks AS (SELECT client, watermark_ts, delete_ts FROM load_watermarks WHERE load_stage = 'dbo_gift'),
batch AS (
    SELECT g.* FROM gift_bronze g LEFT JOIN marks USING (client)
    WHERE update_ts IS NULL OR watermark_ts IS NULL OR update_ts > watermark_ts
),
gift_deletes AS (SELECT effective_pk AS gift_bronze_sk, delete_ts FROM delete_lookup WHERE table_name = 'gift_bronze'),
pending_deletes AS (
    SELECT DISTINCT gift_bronze_sk
    FROM newest JOIN gift_deletes d USING (gift_bronze_sk) LEFT JOIN marks m USING (client)
    WHERE m.delete_ts IS NULL OR d.delete_ts > m.delete_ts
),
unremoved AS (SELECT * FROM usable ANTI JOIN pending_deletes USING (gift_bronze_sk)),
typed_headers AS (
    SELECT * REPLACE (CASE
        WHEN type_name = 'TIMESTAMP_LTZ' THEN 'TimestampType'
        WHEN regexp_full_match(type_name, '(Long|Integer|Double|Float|Timestamp|TimestampNTZ|Date|Boolean|Decimal)Type')
        THEN type_name ELSE 'StringType' END AS type_name)
    FROM export_headers
),
-- The column that each place of an export file stands for, if the file is read as gifts or as a mail plan.
export_names AS (
    WITH RECURSIVE normalized AS (
        SELECT file_id, kind, place, lower(client) || '_' AS prefix,
               regexp_replace(if(kind = 'plan', replace(header, ' ', ''), header), '(.)([A-Z][a-z]+)', '\1_\2', 'g') AS a,
               replace(lower(regexp_replace(a, '([a-z0-9])([A-Z])', '\1_\2', 'g')), '#', 'nmb') AS b,
               rtrim(replace(regexp_replace(b, '[[:punct:] ·]', '_', 'g'), '__', '_'), '_') AS full_name,
               kind = 'gift' AND starts_with(full_name, prefix) AS prefixed,
               if(prefixed, full_name[length(prefix) + 1:], full_name) AS name
        FROM (SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1) AS place FROM export_files),
             (VALUES ('gift'), ('plan')) kinds(kind)
        WHERE header IS NOT NULL
    ),
    renamed(file_id, kind, place, name, step) AS (
        SELECT file_id, kind, place, name, 0 FROM normalized
        QUALIFY prefixed = bool_or(prefixed) OVER (PARTITION BY file_id, kind, name)
        UNION ALL
        SELECT file_id, kind, place, if(moves, new_name, name), step + 1
        FROM (
            SELECT r.*, renames[step + 1].new_name AS new_name,
                   coalesce(name = renames[step + 1].old_name AND name <> new_name, false) AS moves
            FROM renamed r JOIN export_files USING (file_id) WHERE step < len(renames)
        )
        QUALIFY NOT (moves AND bool_or(name = new_name) OVER (PARTITION BY file_id, kind))
    )
    SELECT r.* FROM renamed r JOIN export_files USING (file_id) WHERE step = coalesce(len(renames), 0)
),
export_cells AS (
    SELECT kind, line_no, client, any_value(file_id) AS file_id, any_value(cells) AS cells,
           map_from_entries(list((name, cell)) FILTER (name IS NOT NULL)) AS cell
    FROM (
        SELECT kind, line_no, client, file_id, cells, name,
               arg_min(cells[place], place) FILTER (name <> 'gift_id' OR cells[place] <> 'nan') AS cell
        FROM (SELECT *, 'gift' AS kind FROM gift_export UNION ALL SELECT *, 'plan' FROM plan_export)
        JOIN export_files USING (file_id) LEFT JOIN export_names USING (file_id, kind) GROUP BY ALL
    ) GROUP BY ALL
),
imported_gifts AS (
    WITH trimmed AS (
        SELECT *, [nullif(trim(cell[name], ' '), '') FOR name IN ['gift_date', 'update_ts', 'gift_amount']] AS texts
        FROM export_cells WHERE kind = 'gift'
    ),
    typed AS (
        SELECT *,
               [if(regexp_full_match(t, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
                       AND NOT regexp_matches(t, '^0000|/0000'),
                   try_cast(regexp_replace(t, '^(\d+)/(\d+)/(\d+)', '\3-\1-\2') AS TIMESTAMP), NULL)
                FOR t IN texts[1:2]] AS stamps,
               if(regexp_full_match(texts[3], '-?\$?(\d{1,16}|\d{1,3}(,\d{3}){1,4}|\d(,\d{3}){5})(\.\d\d?)?'),
                  try_cast(translate(texts[3], '$,', '') AS DECIMAL(18,2)), NULL) AS gift_amount
        FROM trimmed
    )
    SELECT *, stamps[1] AS gift_date, stamps[2] AS update_ts, nullif(nullif(cell['gift_id'], ''), 'None') AS known_id,
           (list_count(texts) - list_count(stamps) - (gift_amount IS NOT NULL)::INT)::INT AS unreadable_cells
    FROM typed
)
