-- Each source's loaded fields with their two expressions.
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
), maps AS (
    SELECT source_id, try_cast(field_map AS JSON) AS map FROM ctrl_source
    WHERE json_type(try_cast(field_map AS JSON)) = 'OBJECT'
), entries AS (
    SELECT source_id, field_name,
           if(json_type(entry, '$.FIELD_NAME') = 'VARCHAR', entry ->> '$.FIELD_NAME', NULL) AS column_name,
           if(json_type(entry, '$.FIELD_TRANS') = 'VARCHAR', entry ->> '$.FIELD_TRANS', NULL) AS mapping
    FROM (SELECT source_id, unnest(json_keys(map)) AS field_name, unnest(json_extract(map, '$.*')) AS entry FROM maps)
)
SELECT source_id, field_no, target_id, field_name, is_meta,
       if(is_meta, NULL, coalesce(nullif(replace(mapping, '?', column_name), ''), field_name)) AS source_expr,
       if(expression = '', field_name, replace(expression, '?', field_name)) AS target_expr
FROM ctrl_source JOIN loaded USING (target_id) LEFT JOIN entries USING (source_id, field_name)
