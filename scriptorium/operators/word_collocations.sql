-- Word pairs that stand together more often than chance explains, by log-likelihood ratio.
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
pair_lists AS (
    SELECT CASE WHEN len(tokens) >= 2
                THEN list_transform(range(1, len(tokens)), lambda i: {'first': tokens[i], 'second': tokens[i + 1]})
                ELSE []
           END AS p
    FROM tokens
),
pairs AS (SELECT unnest(p, recursive := true) FROM pair_lists),
counts AS (
    SELECT first, second, count(*) AS a FROM pairs WHERE first <> '' AND second <> '' GROUP BY ALL
),
cells AS (
    SELECT first, second, a,
           CAST(sum(a) OVER (PARTITION BY first) - a AS DOUBLE) AS b,
           CAST(sum(a) OVER (PARTITION BY second) - a AS DOUBLE) AS c,
           CAST(sum(a) OVER () AS DOUBLE) AS n
    FROM counts
),
tables AS (SELECT *, n - a - b - c AS d FROM cells),
scores AS (
    SELECT first, second, a, (a + b) * (a + c) / n AS expected,
           2 * (a * ln(a * n / ((a + b) * (a + c)))
                + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * n / ((a + b) * (b + d))) END
                + CASE WHEN c = 0 THEN 0 ELSE c * ln(c * n / ((c + d) * (a + c))) END
                + CASE WHEN d = 0 THEN 0 ELSE d * ln(d * n / ((c + d) * (b + d))) END) AS score
    FROM tables
)
SELECT first, second, CAST(a AS BIGINT) AS count, score
FROM scores
WHERE a >= 3 AND a > expected AND score >= 10.83
