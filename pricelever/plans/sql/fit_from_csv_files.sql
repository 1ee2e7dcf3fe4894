WITH raw AS ($read_observation_files),
panel AS (SELECT product AS unit, category, price, demand FROM ($parsed_rows) WHERE is_clean)
SELECT * RENAME (unit AS product), '1.0' AS schema_version FROM ($fits)
