-- A version for each day on which a hash changed.
WITH daily AS (
    SELECT *, load_time::DATE AS valid_from FROM contact_feed
    WHERE data_key IS NOT NULL AND data_hash IS NOT NULL AND load_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data_key, valid_from ORDER BY load_time DESC, feed_id DESC) = 1
), starts AS (
    FROM daily QUALIFY lag(data_hash) OVER (PARTITION BY data_key ORDER BY valid_from) IS DISTINCT FROM data_hash
)
SELECT data_key, row_number() OVER chain AS version_no, valid_from, lead(valid_from) OVER chain - 1 AS valid_to,
       feed_id, data_hash, person_id, contact_id, relationship_score
FROM starts WINDOW chain AS (PARTITION BY data_key ORDER BY valid_from)
