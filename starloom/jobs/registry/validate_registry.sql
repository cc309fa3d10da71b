-- The problems of registry entries, one kind after the other.
WITH fields AS (
    SELECT target_id, field ->> '$.FIELD_NAME' AS field_name
    FROM (SELECT target_id, unnest(json_extract(try_cast(data_field AS JSON), '$[*]')) AS field FROM ctrl_target)
    WHERE json_type(field, '$.FIELD_NAME') = 'VARCHAR'
), maps AS (
    SELECT source_id, try_cast(field_map AS JSON) AS map FROM ctrl_source
    WHERE json_type(try_cast(field_map AS JSON)) = 'OBJECT'
), entries AS (
    SELECT source_id, field_name,
           if(json_type(entry, '$.FIELD_NAME') = 'VARCHAR', entry ->> '$.FIELD_NAME', NULL) AS column_name,
           if(json_type(entry, '$.FIELD_TRANS') = 'VARCHAR', entry ->> '$.FIELD_TRANS', NULL) AS mapping
    FROM (SELECT source_id, unnest(json_keys(map)) AS field_name, unnest(json_extract(map, '$.*')) AS entry FROM maps)
), target_problems(entry_id, problem) AS (
    SELECT target_id, 'repeated_name' FROM ctrl_target QUALIFY count(*) OVER (PARTITION BY target_data) > 1
    UNION SELECT target_id, 'bad_scd_type' FROM ctrl_target WHERE (scd_type BETWEEN 1 AND 6) IS NOT TRUE
    UNION SELECT target_id, 'no_source' FROM ctrl_target ANTI JOIN ctrl_source USING (target_id)
    UNION SELECT target_id, 'no_history_table' FROM ctrl_target WHERE scd_type IN (4, 5) AND history_data IS NULL
    UNION SELECT target_id, 'no_fields' FROM ctrl_target ANTI JOIN fields USING (target_id)
    UNION SELECT target_id, 'repeated_field' FROM fields
          GROUP BY target_id, translate(field_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
          HAVING count(*) > 1
), source_problems(entry_id, problem) AS (
    SELECT source_id, 'unknown_target' FROM ctrl_source ANTI JOIN ctrl_target USING (target_id)
    UNION SELECT source_id, 'lost_rename' FROM entries WHERE coalesce(mapping, '') = ''
    UNION SELECT source_id, 'unknown_field'
          FROM entries JOIN ctrl_source USING (source_id) JOIN ctrl_target USING (target_id)
          ANTI JOIN fields USING (target_id, field_name)
)
SELECT 'ctrl_target' AS table_name, * FROM target_problems UNION ALL SELECT 'ctrl_source', * FROM source_problems
