WITH m AS (
    SELECT DISTINCT seq, received_at, message FROM tag_messages
), o AS (
    SELECT seq, received_at, message AS js FROM m
    WHERE json_valid(message) AND json_type(message) = 'OBJECT'
)
SELECT seq AS id, json_extract_string(js, '$.tag') AS tag, json_extract_string(js, '$.value') AS value, received_at AS ts
FROM o
WHERE json_extract_string(js, '$.type') = 'dataChange'
  AND json_type(js, '$.tag') = 'VARCHAR'
  AND json_extract_string(js, '$.tag') <> ''
  AND json_type(js, '$.value') IS NOT NULL AND json_type(js, '$.value') <> 'NULL'
