-- The violations, one rule after the other.
WITH bad(table_name, rule, row_id) AS (
    SELECT 'ctrl_target', 'null_name', target_id FROM ctrl_target WHERE target_data IS NULL
    UNION ALL SELECT 'ctrl_source', 'null_name', source_id FROM ctrl_source WHERE source_data IS NULL
    UNION ALL SELECT 'ctrl_source', 'null_target', source_id FROM ctrl_source WHERE target_id IS NULL
    UNION ALL SELECT 'ctrl_source', 'unknown_target', source_id FROM ctrl_source ANTI JOIN ctrl_target USING (target_id)
              WHERE target_id IS NOT NULL
    UNION ALL SELECT 'ctrl_log', 'null_time', event_id FROM ctrl_log WHERE event_time IS NULL
), listed(table_name, id) AS (
    SELECT 'ctrl_target', target_id FROM ctrl_target
    UNION ALL SELECT 'ctrl_source', source_id FROM ctrl_source
    UNION ALL SELECT 'ctrl_log', event_id FROM ctrl_log
)
SELECT *, 1::BIGINT AS bad_rows FROM bad
UNION ALL SELECT table_name, if(id IS NULL, 'null_id', 'repeated_id'), id, count(*)
          FROM listed GROUP BY table_name, id HAVING id IS NULL OR count(*) > 1
