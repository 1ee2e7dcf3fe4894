WITH panel AS (SELECT product AS unit, category, price, demand FROM ($clean_rows))
SELECT * RENAME (unit AS product) FROM ($fits)
