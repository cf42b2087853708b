WITH carried AS (SELECT client, source_code, count(*) AS gifts FROM newest WHERE source_code IS NOT NULL GROUP BY ALL),
unplanned AS (
    SELECT *, split(source_code, '') AS letters FROM carried ANTI JOIN first_drops USING (client, source_code)
),
planned AS (
    SELECT client, source_code, coalesce(gifts, 0) AS gifts, split(source_code, '') AS letters
    FROM first_drops LEFT JOIN carried USING (client, source_code)
)
SELECT u.client, u.source_code, u.gifts, count(*) AS candidates,
       first(p.source_code ORDER BY p.gifts DESC, p.source_code) AS suggested_code
FROM unplanned u JOIN planned p ON p.client = u.client AND length(p.source_code) = length(u.source_code)
WHERE CASE WHEN u.source_code[:7] = p.source_code[:7] OR u.source_code[8:] = p.source_code[8:]
           THEN len([1 FOR pair IN list_zip(u.letters, p.letters) IF pair[1] <> pair[2]]) = 1 END
GROUP BY ALL
