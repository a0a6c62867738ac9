WITH m AS (
    SELECT DISTINCT seq, received_at, message FROM tag_messages
), o AS (
    SELECT seq, received_at, message AS js FROM m
    WHERE json_valid(message) AND json_type(message) = 'OBJECT'
)
SELECT seq, received_at, json_extract_string(js, '$.tag') AS tag,
       CASE WHEN json_type(js, '$.value') IS NULL OR json_type(js, '$.value') = 'NULL' THEN ''
            ELSE json_extract_string(js, '$.value') END AS value,
       COALESCE(json_type(js, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS value_is_number,
       CASE WHEN json_type(js, '$.ts') = 'VARCHAR' THEN json_extract_string(js, '$.ts') ELSE '' END AS ts
FROM o
WHERE json_extract_string(js, '$.type') = 'dataChange'
  AND json_type(js, '$.tag') = 'VARCHAR'
  AND json_extract_string(js, '$.tag') <> ''
