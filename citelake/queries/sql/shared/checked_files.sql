-- The JSON files with the reason to skip them, or else with their elements.
WITH decoded AS (
  SELECT *, try(decode(content)) AS body FROM landing_files WHERE ends_with(file_name, '.json')
), parsed AS (
  SELECT *, try_cast(body AS JSON) AS value FROM decoded
), judged AS (
  SELECT *, json_extract(value, '$[*]') AS found,
    CASE
      WHEN content IS NULL THEN 'unreadable'
      WHEN body IS NULL THEN 'not_utf8'
      WHEN value IS NULL THEN 'not_json'
      WHEN json_type(value) <> 'ARRAY' THEN 'not_array'
      WHEN NOT list_has_all(['OBJECT', 'NULL'], json_type(value, '$[*]')) THEN 'bad_element'
    END AS reason
  FROM parsed
)
SELECT file_name, reason, octet_length(content) AS size_bytes, landed_at, if(reason IS NULL, found, NULL) AS elements
FROM judged
