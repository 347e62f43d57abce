-- The records as a typed table with every declared field, saved as CSV and read back.
WITH ids AS (SELECT DISTINCT record_id FROM scraped_records),
entries AS (
    SELECT record_id, entry, entry.name AS name, entry.value AS value
    FROM (SELECT record_id, unnest(fields) AS entry, generate_subscripts(fields, 1) AS place
          FROM scraped_records)
    QUALIFY row_number() OVER (PARTITION BY record_id, entry.name ORDER BY place DESC) = 1),
texts AS (SELECT record_id, name,
    nullif(regexp_replace(value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS text
    FROM entries)
SELECT record_id, max(text) FILTER (name = 'tic') AS tic, max(text) FILTER (name = 'company') AS company,
    max(text) FILTER (name = 'sector') AS sector, max(text) FILTER (name = 'quarter') AS "quarter",
    max(CASE WHEN isfinite(TRY_CAST(replace(text, ',', '') AS DOUBLE))
            AND regexp_full_match(replace(text, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(text, ',', '') AS DOUBLE) END) FILTER (name = 'eps') AS eps,
    max(CASE WHEN isfinite(TRY_CAST(replace(text, ',', '') AS DOUBLE))
            AND regexp_full_match(replace(text, ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(text, ',', '') AS DOUBLE) END) FILTER (name = 'revenue') AS revenue
FROM ids LEFT JOIN texts USING (record_id) GROUP BY record_id
