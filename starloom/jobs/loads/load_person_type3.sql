-- dim_person after the embed step.
WITH batch AS (
    SELECT *, load_time AS updated_at FROM person_feed
    QUALIFY row_number() OVER (PARTITION BY data_key, CASE WHEN data_key IS NULL THEN feed_id END
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), stored AS (
    SELECT * EXCLUDE (history), list_transform(history, lambda entry: entry.data_hash) AS history_hashes FROM dim_person
), embedded AS (
    SELECT d.person_id, d.viewable, d.created_at, d.valid_from, d.valid_to, b.*,
           list_append(coalesce(d.history_hashes, []), b.data_hash) AS history_hashes
    FROM stored d JOIN batch b ON d.data_key = b.data_key AND d.data_hash != b.data_hash
), unmatched AS (
    SELECT *, [data_hash] AS history_hashes FROM batch ANTI JOIN dim_person USING (data_key)
), inserted AS (
    SELECT * EXCLUDE (lane), true AS viewable,
           TIMESTAMP '2022-07-12 06:00:00' AS created_at, DATE '2022-07-12' AS valid_from,
           (SELECT coalesce(max(person_id), 0) FROM dim_person) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY data_key NULLS FIRST, feed_id) - 1) AS person_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', data_key, feed_id))[:4])::INT AS lane FROM unmatched)
)
SELECT person_id, full_name, first_name, last_name, title, photo_url, viewable, score, platform_id, organization_id,
       data_key, data_hash, load_time, created_at, updated_at, valid_from, valid_to, history_hashes
FROM (FROM stored ANTI JOIN embedded USING (person_id) UNION ALL BY NAME FROM embedded UNION ALL BY NAME FROM inserted)
