-- Log lines the statistics cannot use, with the reason.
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
)
SELECT log_id, log_file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
