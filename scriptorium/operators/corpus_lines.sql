-- Every line of every non-hidden corpus file, numbered from 1.
-- DuckDB SQL over the tables registered as views under their names.
WITH files AS (
    SELECT file_id, file_name AS doc, body
    FROM corpus_files
    WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))
),
split AS (
    SELECT file_id, doc,
           CASE WHEN body = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')
           END AS ls
    FROM files
),
lines AS (
    SELECT file_id, doc, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line
    FROM split
)
SELECT file_id, doc, line_no, line FROM lines
