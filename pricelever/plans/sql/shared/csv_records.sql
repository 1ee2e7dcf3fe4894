WITH lines AS MATERIALIZED ($csv_lines),
records AS (
    SELECT file_id, header.fields AS names,
        [CASE WHEN field NOT IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN field END FOR field IN line.fields] AS cells
    FROM lines AS line JOIN lines AS header USING (file_id)
    WHERE header.number = 1 AND line.number > 1 AND list_has_all(header.fields, ['product', 'price', 'demand'])
)
SELECT file_id, len(cells) > len(names) AS overlong,
    cells[list_position(names, 'product')] AS product, cells[list_position(names, 'category')] AS category,
    cells[list_position(names, 'price')] AS price, cells[list_position(names, 'demand')] AS demand
FROM records
