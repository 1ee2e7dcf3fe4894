SELECT file_id, product, category, price, demand FROM ($csv_records) WHERE NOT overlong
