-- dim_person after each member's last change.
WITH changes AS (
    SELECT *, translate(trim(member_ref, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS data_key,
           translate(trim(digest, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS action
    FROM crm_feed
), deciding AS (
    FROM changes WHERE data_key != '' AND changed_at IS NOT NULL AND action IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY changed_at DESC, feed_id DESC) = 1
), batch AS (
    SELECT feed_id, action, data_key, fingerprint AS data_hash, job_title AS title, changed_at AS load_time
    FROM deciding
), open_rows AS (
    FROM dim_person WHERE valid_to IS NULL
), touched AS (
    SELECT d.* REPLACE (b.load_time::DATE - 1 AS valid_to)
    FROM open_rows d JOIN batch b ON d.data_key = b.data_key WHERE action = 'delete'
    UNION ALL BY NAME
    SELECT d.person_id, d.valid_from, b.*
    FROM open_rows d JOIN batch b ON d.data_key = b.data_key AND d.data_hash != b.data_hash WHERE action != 'delete'
), unmatched AS (
    FROM batch ANTI JOIN open_rows USING (data_key) WHERE action != 'delete'
), inserted AS (
    SELECT * EXCLUDE (lane), DATE '2022-07-12' AS valid_from,
           (SELECT coalesce(max(person_id), 0) FROM dim_person) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY data_key NULLS FIRST, feed_id) - 1) AS person_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', data_key, feed_id))[:4])::INT AS lane FROM unmatched)
)
SELECT person_id, data_key, data_hash, title, load_time, valid_from, valid_to
FROM (FROM dim_person ANTI JOIN touched USING (person_id)
      UNION ALL BY NAME FROM touched
      UNION ALL BY NAME FROM inserted)
