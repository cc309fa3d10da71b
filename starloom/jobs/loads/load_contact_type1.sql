-- fact_contact after the upsert step.
WITH batch AS (
    SELECT *, load_time AS updated_at FROM contact_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), overwritten AS (
    SELECT d.person_contact_id, d.viewable_contact, d.created_at, d.valid_from, b.*
    FROM fact_contact d JOIN batch b ON d.data_key = b.data_key AND d.data_hash != b.data_hash
    WHERE d.valid_to IS NULL
), unmatched AS (
    SELECT b.* FROM batch b ANTI JOIN (FROM fact_contact WHERE valid_to IS NULL) USING (data_key)
), inserted AS (
    SELECT * EXCLUDE (lane), true AS viewable_contact,
           TIMESTAMP '2022-07-12 06:00:00' AS created_at, DATE '2022-07-12' AS valid_from,
           (SELECT coalesce(max(person_contact_id), 0) FROM fact_contact) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY data_key NULLS FIRST, feed_id) - 1) AS person_contact_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', data_key, feed_id))[:4])::INT AS lane FROM unmatched)
), loaded AS (
    FROM fact_contact ANTI JOIN overwritten USING (person_contact_id)
    UNION ALL BY NAME FROM overwritten
    UNION ALL BY NAME FROM inserted
)
SELECT person_contact_id, person_id, contact_id, internal_contact, viewable_contact, relationship_score,
       last_activity_time, business_run_date, platform_id, data_key, data_hash, load_time, created_at, updated_at,
       valid_from, valid_to
FROM loaded
