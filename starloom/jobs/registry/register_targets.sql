-- ctrl_target after each table's last valid request.
WITH counted AS (
    FROM ctrl_request
    WHERE request_kind = 'TARGET' AND target_data IS NOT NULL AND json_valid(ctrl_field) IS NOT FALSE
      AND json_valid(data_field) IS NOT FALSE AND json_valid(meta_field) IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY target_data ORDER BY request_id DESC) = 1
), unmatched AS (
    FROM counted ANTI JOIN ctrl_target USING (target_data)
), inserted AS (
    SELECT * EXCLUDE (lane),
           (SELECT coalesce(max(target_id), 0) FROM ctrl_target) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY target_data NULLS FIRST) - 1) AS target_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', target_data))[:4])::INT AS lane FROM unmatched)
)
SELECT target_id, target_label, target_type, target_data, history_data, process_priority, scd_type, ctrl_field,
       data_field, meta_field, request_id
FROM (FROM ctrl_target ANTI JOIN counted USING (target_data)
      UNION ALL BY NAME SELECT t.target_id, c.* FROM counted c JOIN ctrl_target t USING (target_data)
      UNION ALL BY NAME FROM inserted)
