-- Each target's control columns and lists of fields.
WITH lists AS (
    SELECT target_id, coalesce(json_extract(try_cast(data_field AS JSON), '$[*]'), []) AS data,
           list_concat(data, coalesce(json_extract(try_cast(meta_field AS JSON), '$[*]'), [])) AS listed
    FROM ctrl_target
), fields AS (
    SELECT target_id, field_no, field_no >= len(data) AS is_meta, field,
           if(json_type(field, '$.FIELD_NAME') = 'VARCHAR', field ->> '$.FIELD_NAME', NULL) AS field_name,
           if(json_type(field, '$.FIELD_TRANS') = 'VARCHAR', field ->> '$.FIELD_TRANS', NULL) AS expression
    FROM (SELECT *, unnest(listed) AS field, generate_subscripts(listed, 1)::INT - 1 AS field_no FROM lists)
), loaded AS (
    FROM fields WHERE field_name IS NOT NULL AND lower(expression) NOT IN ('identity', 'autoincrement')
), names AS (
    SELECT target_id, count(*) AS field_count, string_agg(field_name, ',' ORDER BY field_no) AS loaded_fields,
           string_agg(field_name, ',' ORDER BY field_no) FILTER ((field -> '$.FIELD_FOR_KEY') = 'true') AS key_fields,
           string_agg(field_name, ',' ORDER BY field_no) FILTER ((field -> '$.FIELD_FOR_HASH') = 'true') AS hash_fields
    FROM loaded GROUP BY target_id
)
SELECT target_id,
       coalesce(if(json_type(control, '$.DATA_KEY_FIELD') = 'VARCHAR', control ->> '$.DATA_KEY_FIELD', NULL),
                'DATA_KEY') AS key_field,
       coalesce(if(json_type(control, '$.DATA_HASH_FIELD') = 'VARCHAR', control ->> '$.DATA_HASH_FIELD', NULL),
                'DATA_HASH') AS hash_field,
       coalesce(if(json_type(control, '$.DATA_TIME_FIELD') = 'VARCHAR', control ->> '$.DATA_TIME_FIELD', NULL),
                'DATA_TIME') AS time_field,
       coalesce(if(json_type(control, '$.VALID_FROM_FIELD') = 'VARCHAR', control ->> '$.VALID_FROM_FIELD', NULL),
                'VALID_FROM') AS from_field,
       coalesce(if(json_type(control, '$.VALID_TO_FIELD') = 'VARCHAR', control ->> '$.VALID_TO_FIELD', NULL),
                'VALID_TO') AS to_field,
       coalesce(field_count, 0)::INT AS field_count, coalesce(loaded_fields, '') AS loaded_fields,
       coalesce(key_fields, '') AS key_fields, coalesce(hash_fields, '') AS hash_fields
FROM (SELECT target_id, try_cast(ctrl_field AS JSON) AS control FROM ctrl_target) LEFT JOIN names USING (target_id)
