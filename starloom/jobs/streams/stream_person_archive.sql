-- What one type 4 load per two-hour slot archives, applied one after the other.
WITH RECURSIVE taken AS (
    FROM person_feed WHERE data_key IS NOT NULL AND load_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data_key, load_time::DATE, hour(load_time) // 2
                               ORDER BY load_time DESC, feed_id DESC) = 1
), steps AS (
    SELECT data_key, row_number() OVER (PARTITION BY data_key ORDER BY load_time) AS step, load_time::DATE AS day,
           struct_pack(feed_id, data_hash, full_name, title, organization_id, load_time) AS incoming
    FROM taken
), stored AS (
    SELECT data_key, person_id, valid_from, valid_to,
           struct_pack(feed_id := NULL::BIGINT, data_hash, full_name, title, organization_id, load_time) AS content
    FROM dim_person
), at_first AS (
    SELECT 0::BIGINT AS step, * FROM stored
    UNION ALL SELECT step, data_key, NULL, day, NULL, incoming
              FROM steps ANTI JOIN (FROM stored WHERE valid_to IS NULL) USING (data_key) WHERE step = 1
), states AS (
    FROM at_first WHERE valid_to IS NULL
    UNION ALL
    SELECT s.step, s.data_key, person_id, valid_from, valid_to,
           if(content.data_hash != incoming.data_hash, incoming, content)
    FROM states o JOIN steps s ON s.data_key = o.data_key AND s.step = o.step + 1
)
SELECT person_id AS old_person_id, o.data_key, content.data_hash AS data_hash, content.title AS title,
       content.load_time AS load_time, valid_from, incoming.feed_id AS replaced_by
FROM states o JOIN steps s ON s.data_key = o.data_key AND s.step = o.step + 1
WHERE content.data_hash != incoming.data_hash AND valid_from < day - 1
