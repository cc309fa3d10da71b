-- Each load's place in its group under both orders, where the two differ.
SELECT source_id, target_id, target_type, process_priority,
       row_number() OVER (PARTITION BY target_type
                          ORDER BY process_priority NULLS LAST, target_id, source_id) AS text_order,
       row_number() OVER (PARTITION BY target_type
                          ORDER BY try_cast(process_priority AS DOUBLE) NULLS LAST, target_id, source_id)
           AS numeric_order
FROM ctrl_source JOIN ctrl_target USING (target_id)
WHERE scd_type BETWEEN 1 AND 6
QUALIFY text_order != numeric_order
