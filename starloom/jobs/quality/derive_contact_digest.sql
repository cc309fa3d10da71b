-- The actions that turn the open facts (d) into the snapshot (s).
WITH s AS (
    FROM contact_feed WHERE data_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
), d AS (
    FROM fact_contact WHERE data_key IS NOT NULL AND valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY person_contact_id DESC) = 1
)
SELECT data_key,
       CASE WHEN person_contact_id IS NULL THEN 'INSERT' WHEN feed_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS digest,
       feed_id, s.data_hash AS new_hash, person_contact_id, d.data_hash AS old_hash
FROM s FULL JOIN d USING (data_key)
WHERE person_contact_id IS NULL OR feed_id IS NULL OR s.data_hash != d.data_hash
