WITH listed AS (SELECT client, coalesce(source_code, source_code_alt) AS source_code FROM plan_rows WHERE fy > 1900)
SELECT client, if(starts_with(source_code, 'BUDGET_SC'), 'budget_missing_sc', 'load_source_codes') AS source,
       source_code, concat(upper(client), '_sc_', source_code) AS sc_key_curated
FROM listed
UNION
SELECT client, 'unsourced fallbacks', 'UNSOURCED-FY' || coalesce(fy::TEXT, 'XXXX'),
       concat(upper(client), '_unsourced_FY', fy)
FROM placeholder_years
UNION
SELECT client, 'inferred from trx', nullif(nullif(source_code, ''), 'NONE') AS code,
       concat(upper(client), '_trx_', code)
FROM dated ANTI JOIN listed USING (client, source_code)
