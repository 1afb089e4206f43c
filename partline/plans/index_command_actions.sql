-- Accepted index commands: each (cmd_id, body) once at its earliest
-- arrival; a JSON object with a known command, a known target and, for
-- add-index and delete-index, an id of decimal digits.
WITH f AS (
    SELECT cmd_id, body, min(received_at) AS received_at
    FROM index_commands GROUP BY cmd_id, body
), c AS (
    SELECT cmd_id, received_at, CASE WHEN json_valid(body) THEN body END AS body FROM f
), p AS (
    SELECT cmd_id, received_at, body,
           lower(regexp_replace(json_extract_string(body, '$.cmd'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS cmd,
           regexp_replace(lower(json_extract_string(body, '$.index')), '\.(es|pro|key|sql)_v[0-9]+$', '') AS target,
           CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS id
    FROM c
    WHERE json_type(body) = 'OBJECT'
      AND json_type(body, '$.cmd') = 'VARCHAR' AND json_type(body, '$.index') = 'VARCHAR'
)
SELECT cmd_id, received_at, cmd, target,
       CASE WHEN cmd IN ('addindex', 'delindex') THEN id END AS doc_id,
       CASE WHEN cmd = 'addindex' THEN CAST(json_extract(body, '$.doc') AS VARCHAR) END AS doc
FROM p
WHERE cmd IN ('addindex', 'delindex', 'incrindex', 'fullindex')
  AND target IN ('house', 'sup01', 'sup02', 'sup03', 'sup04', 'sup07', 'sup10', 'sup11', 'sup13',
                 'sup14', 'sup20', 'sup22', 'sup23', 'sup26', 'sup27', 'sup33', 'sup34')
  AND (cmd NOT IN ('addindex', 'delindex') OR coalesce(regexp_full_match(id, '[0-9]+'), false))
