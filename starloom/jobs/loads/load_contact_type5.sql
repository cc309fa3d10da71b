-- The facts that the archive step copies, with what overwrites them.
WITH batch AS (
    SELECT *, load_time AS updated_at FROM contact_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), archived AS (
    SELECT d.*, b.data_hash AS new_hash, b.load_time AS new_load_time
    FROM fact_contact d JOIN batch b ON d.data_key = b.data_key AND d.data_hash != b.data_hash
    WHERE d.valid_to IS NULL AND d.valid_from < b.load_time::DATE - 1
)
SELECT * FROM archived
