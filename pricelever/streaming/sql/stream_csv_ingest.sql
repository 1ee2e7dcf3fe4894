WITH raw AS ($read_observation_files)
SELECT file_id, product, category, price, demand FROM ($parsed_rows) WHERE is_clean
