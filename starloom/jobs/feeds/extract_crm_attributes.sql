-- Typed attributes of the JSON column.
SELECT feed_id,
       CASE WHEN extra_json IS NULL THEN 'missing' WHEN json_type(extra) = 'OBJECT' THEN 'object' ELSE 'invalid' END
           AS json_state,
       if(json_type(extra, '$.visible') = 'BOOLEAN', (extra ->> '$.visible') = 'true', NULL) AS visible,
       if(json_type(extra, '$.office.town') = 'VARCHAR', extra ->> '$.office.town', NULL) AS town,
       if(json_type(extra, '$.office.floor') IN ('BIGINT', 'UBIGINT'),
          try_cast(extra ->> '$.office.floor' AS BIGINT), NULL) AS floor_no,
       if(json_type(extra, '$.tags') = 'ARRAY', json_array_length(extra, '$.tags')::INT, NULL) AS tag_count,
       if(json_type(extra, '$.tags[0]') = 'VARCHAR', extra ->> '$.tags[0]', NULL) AS first_tag
FROM (SELECT DISTINCT feed_id, extra_json, try_cast(extra_json AS JSON) AS extra FROM crm_feed)
