-- The rows that a type 1 load of the persons on platforms in service writes.
WITH in_service AS (
    FROM person_feed SEMI JOIN (FROM ref_platform WHERE in_service) USING (platform_id)
), batch AS (
    SELECT * FROM in_service
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
)
SELECT if(d.person_id IS NULL, 'insert', 'update') AS change_kind, d.person_id AS old_person_id,
       d.data_hash AS old_hash, b.feed_id, b.data_key, b.data_hash, b.full_name, b.title, b.platform_id, b.load_time
FROM batch b LEFT JOIN (FROM dim_person WHERE valid_to IS NULL) d ON d.data_key = b.data_key
WHERE d.person_id IS NULL OR d.data_hash != b.data_hash
