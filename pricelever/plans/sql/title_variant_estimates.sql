WITH panel AS (
    SELECT trim(regexp_replace(nfc_normalize(lower(product)), '[\p{Z}\t-\r\x{85}]+', ' ', 'g'), ' ') AS unit,
        product, category, price, demand
    FROM ($clean_rows)
    WHERE unit <> ''
)
SELECT * RENAME (unit AS product_key)
FROM (SELECT unit, count(DISTINCT product) AS n_titles FROM panel GROUP BY unit) JOIN ($fits) USING (unit)
