-- Occurrences of every bigram within each document.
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
),
tokens AS (
    SELECT file_id, doc, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ')
           END AS tokens
    FROM lines
),
gram_lists AS (
    SELECT file_id, doc, line_no,
           CASE WHEN len(tokens) >= 2
                THEN list_transform(range(1, len(tokens) - 0), lambda i: array_to_string(tokens[i:i + 1], ' '))
                ELSE []::VARCHAR[]
           END AS g
    FROM tokens
),
grams AS (
    SELECT file_id, doc, line_no, CAST(generate_subscripts(g, 1) AS INTEGER) AS pos, unnest(g) AS ngram
    FROM gram_lists
)
SELECT doc, ngram, CAST(count(*) AS BIGINT) AS count FROM grams GROUP BY doc, ngram
