WITH panel AS (
    SELECT product AS unit, NULL::VARCHAR AS category, price, demand::DOUBLE AS demand FROM ($stream_daily_panel)
)
SELECT * RENAME (unit AS product) FROM ($fits)
