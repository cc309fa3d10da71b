-- dim_person after the upsert step.
WITH batch AS (
    SELECT *, load_time AS updated_at FROM person_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), overwritten AS (
    SELECT d.person_id, d.viewable, d.created_at, d.valid_from, b.*
    FROM dim_person d JOIN batch b ON d.data_key = b.data_key AND d.data_hash != b.data_hash
    WHERE d.valid_to IS NULL
), unmatched AS (
    SELECT b.* FROM batch b ANTI JOIN (FROM dim_person WHERE valid_to IS NULL) USING (data_key)
), inserted AS (
    SELECT * EXCLUDE (lane), true AS viewable,
           TIMESTAMP '2022-07-12 06:00:00' AS created_at, DATE '2022-07-12' AS valid_from,
           (SELECT coalesce(max(person_id), 0) FROM dim_person) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY data_key NULLS FIRST, feed_id) - 1) AS person_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', data_key, feed_id))[:4])::INT AS lane FROM unmatched)
), loaded AS (
    FROM dim_person ANTI JOIN overwritten USING (person_id)
    UNION ALL BY NAME FROM overwritten
    UNION ALL BY NAME FROM inserted
)
SELECT person_id, full_name, first_name, last_name, title, photo_url, viewable, score, platform_id, organization_id,
       data_key, data_hash, load_time, created_at, updated_at, valid_from, valid_to
FROM loaded
