SELECT tag AS raw_tag,
       '.' || CASE WHEN strpos(tag, '.') > 0 THEN substr(tag, strpos(tag, '.') + 1) ELSE tag END AS tag,
       count(DISTINCT seq) AS message_count
FROM @decode_messages@
GROUP BY 1
