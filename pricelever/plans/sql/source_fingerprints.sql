SELECT file_id, file_name, strlen(csv_text) AS n_bytes, coalesce(sha256(csv_text), 'unknown') AS sha256,
    CASE WHEN csv_text IS NOT NULL THEN min(file_id) OVER (PARTITION BY csv_text) END AS first_file_id
FROM observation_files
