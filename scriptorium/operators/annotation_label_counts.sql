-- Tokens and distinct files per entity label.
-- DuckDB SQL over the tables registered as views under their names.
WITH valid AS (
    SELECT annotation_id, file_id, sentence_id, CAST(json_extract(reply, '$.sentences') AS JSON[]) AS sentences
    FROM ner_annotations
    WHERE reply IS NOT NULL AND json_valid(reply)
),
sentences AS (
    SELECT annotation_id, file_id, sentence_id,
           CAST(generate_subscripts(sentences, 1) - 1 AS INTEGER) AS sent_pos,
           unnest(sentences) AS s
    FROM valid
),
token_lists AS (
    SELECT annotation_id, file_id, sentence_id, sent_pos, CAST(json_extract(s, '$.tokens') AS JSON[]) AS toks
    FROM sentences
),
tokens AS (
    SELECT annotation_id, file_id, sentence_id, sent_pos,
           CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_pos,
           unnest(toks) AS tok
    FROM token_lists
),
token_rows AS (
    SELECT annotation_id, file_id, sentence_id, sent_pos, token_pos,
           json_extract_string(tok, '$.word') AS word,
           json_extract_string(tok, '$.ner') AS ner
    FROM tokens
)
SELECT ner AS label, CAST(count(*) AS BIGINT) AS tokens, CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM token_rows
WHERE ner IS NOT NULL
GROUP BY ner
