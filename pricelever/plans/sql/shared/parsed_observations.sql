WITH raw AS (FROM price_observations)
FROM ($parsed_rows)
