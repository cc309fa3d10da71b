-- fact_contact after an upsert by both persons and the platform.
WITH batch AS (
    SELECT *, load_time AS updated_at FROM contact_feed
    WHERE person_id IS NOT NULL AND contact_id IS NOT NULL AND platform_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id, contact_id, platform_id
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), overwritten AS (
    SELECT d.person_contact_id, d.viewable_contact, d.created_at, d.valid_from, b.*
    FROM batch b JOIN fact_contact d USING (person_id, contact_id, platform_id) WHERE d.valid_to IS NULL
), unmatched AS (
    FROM batch ANTI JOIN (FROM fact_contact WHERE valid_to IS NULL) USING (person_id, contact_id, platform_id)
), inserted AS (
    SELECT * EXCLUDE (lane), true AS viewable_contact,
           TIMESTAMP '2022-07-12 06:00:00' AS created_at, DATE '2022-07-12' AS valid_from,
           (SELECT coalesce(max(person_contact_id), 0) FROM fact_contact) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY person_id NULLS FIRST, contact_id, platform_id) - 1) AS person_contact_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', person_id, contact_id, platform_id))[:4])::INT AS lane FROM unmatched)
)
SELECT person_contact_id, person_id, contact_id, internal_contact, viewable_contact, relationship_score,
       last_activity_time, business_run_date, platform_id, data_key, data_hash, load_time, created_at, updated_at,
       valid_from, valid_to
FROM (FROM fact_contact ANTI JOIN overwritten USING (person_contact_id)
      UNION ALL BY NAME FROM overwritten
      UNION ALL BY NAME FROM inserted)
