-- Each member's last change, unless that is a delete.
WITH changes AS (
    SELECT *, translate(trim(member_ref, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS data_key,
           translate(trim(digest, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS action
    FROM crm_feed
), deciding AS (
    FROM changes WHERE data_key != '' AND changed_at IS NOT NULL AND action IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY changed_at DESC, feed_id DESC) = 1
)
SELECT data_key, feed_id, fingerprint, job_title, changed_at FROM deciding WHERE action != 'delete'
