-- The index name of every command whose body is a JSON object with string
-- cmd and index, lower-cased and stripped of a version suffix, and whether it
-- names a known target.
WITH c AS (
    SELECT cmd_id, received_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM index_commands
), p AS (
    SELECT cmd_id, received_at, json_extract_string(body, '$.index') AS index_name
    FROM c
    WHERE json_type(body) = 'OBJECT'
      AND json_type(body, '$.cmd') = 'VARCHAR' AND json_type(body, '$.index') = 'VARCHAR'
), t AS (
    SELECT *, regexp_replace(lower(index_name), '\.(es|pro|key|sql)_v[0-9]+$', '') AS target FROM p
)
SELECT cmd_id, received_at, index_name, target,
       target IN ('house', 'sup01', 'sup02', 'sup03', 'sup04', 'sup07', 'sup10', 'sup11', 'sup13',
                  'sup14', 'sup20', 'sup22', 'sup23', 'sup26', 'sup27', 'sup33', 'sup34') AS known
FROM t
