-- Payload statistics per base URL, endpoint and method.
-- DuckDB SQL over the tables registered as views under their names.
WITH trimmed AS (
    SELECT *, regexp_replace(line, ',+$', '') AS t FROM request_log
),
fielded AS (
    SELECT *, CASE WHEN t <> '' THEN string_split(t, ',') END AS fields FROM trimmed
),
sized AS (
    SELECT *, fields[1] AS base_url, fields[-1] AS size_text FROM fielded
),
units AS (
    SELECT *,
           regexp_extract(size_text, '^([+-]?[0-9]+)(B|KB|MB)$', 1) AS num,
           regexp_extract(size_text, '^([+-]?[0-9]+)(B|KB|MB)$', 2) AS unit
    FROM sized
),
wide AS (
    SELECT *,
           TRY_CAST(num AS HUGEINT)
             * CASE unit WHEN 'B' THEN 1 WHEN 'KB' THEN 1024 WHEN 'MB' THEN 1048576 END AS hb
    FROM units
),
parsed AS (
    SELECT *,
           CASE WHEN hb BETWEEN -9223372036854775808 AND 9223372036854775807
                THEN CAST(hb AS BIGINT) END AS bytes,
           CASE WHEN fields IS NULL THEN 'blank'
                WHEN NOT (hb BETWEEN -9223372036854775808 AND 9223372036854775807) OR hb IS NULL
                THEN 'bad_size' END AS reason
    FROM wide
),
valid AS (
    SELECT base_url, array_to_string(fields[2:len(fields) - 2], ',') AS endpoint, fields[-2] AS method, bytes
    FROM parsed
    WHERE bytes IS NOT NULL AND len(fields) >= 4
)
SELECT base_url, endpoint, method, CAST(n AS BIGINT) AS requests,
       min_bytes, max_bytes,
       CAST((s - (((s % n) + n) % n)) // n AS BIGINT) AS mean_bytes,
       CAST((n * q - s * s) // (n * n) AS DECIMAL(38, 0)) AS variance
FROM (
    SELECT base_url, endpoint, method,
           CAST(count(*) AS HUGEINT) AS n,
           sum(CAST(bytes AS HUGEINT)) AS s,
           sum(CAST(bytes AS HUGEINT) * CAST(bytes AS HUGEINT)) AS q,
           min(bytes) AS min_bytes, max(bytes) AS max_bytes
    FROM valid
    GROUP BY base_url, endpoint, method
)
