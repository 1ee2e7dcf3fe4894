-- Every non-empty record of every extract as a list of fields. Record 1 is the header.
WITH records AS (
    SELECT file_id, regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS texts
    FROM observation_files
),
numbered AS (SELECT file_id, generate_subscripts(texts, 1) AS number, unnest(texts) AS text FROM records)
SELECT file_id, number,
    [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || text, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
FROM numbered
