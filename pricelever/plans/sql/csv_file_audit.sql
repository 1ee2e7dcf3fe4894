WITH raw AS ($csv_records),
counts AS (
    SELECT file_id, count(*) FILTER (NOT overlong) AS accepted, count(*) FILTER (overlong) AS refused,
        count(*) FILTER (is_clean AND NOT overlong) AS clean
    FROM ($parsed_rows)
    GROUP BY file_id
)
SELECT file_id,
    CASE
        WHEN csv_text IS NULL THEN 'missing'
        WHEN fields IS NULL THEN 'empty'
        WHEN NOT list_has_all(fields, ['product', 'price', 'demand']) THEN 'bad_header'
        ELSE 'ok'
    END AS status,
    CASE status WHEN 'ok' THEN len(fields)::INT END AS n_columns,
    CASE status WHEN 'ok' THEN list_contains(fields, 'category') END AS has_category,
    CASE status WHEN 'ok' THEN coalesce(accepted, 0) END AS n_records,
    CASE status WHEN 'ok' THEN coalesce(refused, 0) END AS n_overlong,
    CASE status WHEN 'ok' THEN coalesce(clean, 0) END AS n_clean
FROM observation_files
LEFT JOIN (FROM ($csv_lines) WHERE number = 1) USING (file_id)
LEFT JOIN counts USING (file_id)
