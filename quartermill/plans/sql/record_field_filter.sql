-- Each record with only the wanted fields that it has.
WITH ids AS (SELECT DISTINCT record_id FROM scraped_records),
entries AS (
    SELECT record_id, entry, entry.name AS name, entry.value AS value
    FROM (SELECT record_id, unnest(fields) AS entry, generate_subscripts(fields, 1) AS place
          FROM scraped_records)
    QUALIFY row_number() OVER (PARTITION BY record_id, entry.name ORDER BY place DESC) = 1)
SELECT record_id, coalesce(
    list(entry ORDER BY name) FILTER (name IN ('tic', 'sector', 'eps', 'rating')), []) AS fields
FROM ids LEFT JOIN entries USING (record_id) GROUP BY record_id
