-- The number of requests asking for each term.
-- DuckDB SQL over the tables registered as views under their names.
WITH terms AS (
    SELECT request_id, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS term
    FROM search_requests
)
SELECT term, CAST(count(DISTINCT request_id) AS BIGINT) AS requests
FROM terms
GROUP BY term
