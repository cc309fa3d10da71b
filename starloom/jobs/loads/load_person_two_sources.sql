-- dim_person after an upsert from the person feed and then one from the CRM.
WITH members AS (
    SELECT feed_id, fingerprint AS data_hash, job_title AS title, changed_at AS load_time,
           translate(trim(member_ref, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS data_key
    FROM crm_feed
), person_batch AS (
    SELECT feed_id, data_key, data_hash, title, load_time, 'person_feed' AS last_source FROM person_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), person_overwritten AS (
    SELECT d.person_id, d.full_name, d.valid_from, b.*
    FROM dim_person d JOIN person_batch b ON d.data_key = b.data_key AND d.data_hash != b.data_hash
    WHERE d.valid_to IS NULL
), person_unmatched AS (
    FROM person_batch ANTI JOIN (FROM dim_person WHERE valid_to IS NULL) USING (data_key)
), person_inserted AS (
    SELECT * EXCLUDE (lane), DATE '2022-07-12' AS valid_from,
           (SELECT coalesce(max(person_id), 0) FROM dim_person) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY data_key NULLS FIRST, feed_id) - 1) AS person_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', data_key, feed_id))[:4])::INT AS lane FROM person_unmatched)
), after_persons AS (
    FROM dim_person ANTI JOIN person_overwritten USING (person_id)
    UNION ALL BY NAME FROM person_overwritten
    UNION ALL BY NAME FROM person_inserted
), crm_batch AS (
    SELECT feed_id, data_key, data_hash, title, load_time, 'crm_feed' AS last_source FROM members
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), crm_overwritten AS (
    SELECT d.person_id, d.full_name, d.valid_from, b.*
    FROM after_persons d JOIN crm_batch b ON d.data_key = b.data_key AND d.data_hash != b.data_hash
    WHERE d.valid_to IS NULL
), crm_unmatched AS (
    FROM crm_batch ANTI JOIN (FROM after_persons WHERE valid_to IS NULL) USING (data_key)
), crm_inserted AS (
    SELECT * EXCLUDE (lane), DATE '2022-07-12' AS valid_from,
           (SELECT coalesce(max(person_id), 0) FROM after_persons) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY data_key NULLS FIRST, feed_id) - 1) AS person_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', data_key, feed_id))[:4])::INT AS lane FROM crm_unmatched)
), after_crm AS (
    FROM after_persons ANTI JOIN crm_overwritten USING (person_id)
    UNION ALL BY NAME FROM crm_overwritten
    UNION ALL BY NAME FROM crm_inserted
)
SELECT person_id, data_key, data_hash, title, load_time, full_name, valid_from, valid_to, last_source FROM after_crm
