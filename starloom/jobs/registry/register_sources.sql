-- ctrl_source after each source's last valid request.
WITH counted AS (
    FROM ctrl_request
    JOIN (SELECT target_data, min(target_id) AS target_id FROM ctrl_target GROUP BY ALL) USING (target_data)
    WHERE request_kind = 'SOURCE' AND source_data IS NOT NULL AND json_valid(field_map) IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY source_data ORDER BY request_id DESC) = 1
), unmatched AS (
    FROM counted ANTI JOIN ctrl_source USING (source_data)
), inserted AS (
    SELECT * EXCLUDE (lane),
           (SELECT coalesce(max(source_id), 0) FROM ctrl_source) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY source_data NULLS FIRST) - 1) AS source_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', source_data))[:4])::INT AS lane FROM unmatched)
)
SELECT source_id, target_id, source_label, source_data, source_enabled, field_map, transformation, request_id
FROM (FROM ctrl_source ANTI JOIN counted USING (source_data)
      UNION ALL BY NAME SELECT s.source_id, c.* FROM counted c JOIN ctrl_source s USING (source_data)
      UNION ALL BY NAME FROM inserted)
