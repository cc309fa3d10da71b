-- The steps of all registered loads, in the order of their group.
WITH loads AS (
    SELECT *, [['upsert'], ['close', 'upsert'], ['embed'], ['archive', 'upsert'], ['archive', 'upsert'],
               ['embed', 'close', 'upsert']][scd_type] AS steps,
           row_number() OVER (PARTITION BY target_type ORDER BY process_priority NULLS LAST, target_id, source_id)
               AS load_order
    FROM ctrl_source JOIN ctrl_target USING (target_id) WHERE scd_type BETWEEN 1 AND 6
)
SELECT source_id, step_no, target_id, target_type, load_order, step,
       if(transformation != '', transformation, source_data) AS read_from,
       if(step = 'archive', history_data, target_data) AS write_to
FROM (SELECT *, unnest(steps) AS step, generate_subscripts(steps, 1)::INT AS step_no FROM loads)
