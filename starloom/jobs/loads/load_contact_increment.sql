-- The rows that a type 1 load of the deliveries past the mark writes.
WITH increment AS (
    FROM contact_feed WHERE load_time > coalesce((SELECT max(load_time) FROM fact_contact), '-infinity')
), batch AS (
    SELECT * FROM increment
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
)
SELECT if(d.person_contact_id IS NULL, 'insert', 'update') AS change_kind, d.person_contact_id AS old_id,
       b.feed_id, b.data_key, b.data_hash, b.person_id, b.contact_id, b.relationship_score, b.load_time,
       (SELECT max(load_time) FROM increment) AS next_mark
FROM batch b LEFT JOIN (FROM fact_contact WHERE valid_to IS NULL) d ON d.data_key = b.data_key
WHERE d.person_contact_id IS NULL OR d.data_hash != b.data_hash
