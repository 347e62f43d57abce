-- The most frequent words of each text field.
WITH entries AS (
    SELECT record_id, entry, entry.name AS name, entry.value AS value
    FROM (SELECT record_id, unnest(fields) AS entry, generate_subscripts(fields, 1) AS place
          FROM scraped_records)
    QUALIFY row_number() OVER (PARTITION BY record_id, entry.name ORDER BY place DESC) = 1),
counts AS (
    SELECT name AS field_name, lower(run) AS word, count(*) AS n_occurrences,
        count(DISTINCT record_id) AS n_records
    FROM (SELECT record_id, name, unnest(regexp_extract_all(value, '\pL+')) AS run FROM entries
          WHERE name IN ('company', 'sector', 'note'))
    GROUP BY ALL)
SELECT field_name,
    (row_number() OVER (PARTITION BY field_name ORDER BY n_occurrences DESC, word))::INT AS word_rank,
    word, n_occurrences, n_records
FROM counts QUALIFY word_rank <= 20
