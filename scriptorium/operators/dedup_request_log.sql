-- One row per log_id.
-- DuckDB SQL over the tables registered as views under their names.
SELECT log_id, log_file, line_no, logged_at, received_at, line
FROM (SELECT DISTINCT ON (log_id) * FROM request_log ORDER BY log_id, received_at, log_file, line_no) AS d
