-- dim_person after one type 2 load per day, applied one after the other.
WITH RECURSIVE taken AS (
    FROM person_feed WHERE data_key IS NOT NULL AND load_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data_key, load_time::DATE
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
    FROM at_first
    UNION ALL (
        WITH met AS (
            SELECT s.*, person_id, valid_from, content, (content.data_hash != incoming.data_hash) IS TRUE AS changed,
                   (changed AND valid_from < day - 1) IS TRUE AS closes
            FROM states o JOIN steps s ON s.data_key = o.data_key AND s.step = o.step + 1 WHERE valid_to IS NULL
        )
        SELECT step, data_key, person_id, valid_from, if(closes, day - 1, NULL),
               if(changed AND NOT closes, incoming, content)
        FROM met
        UNION ALL SELECT step, data_key, NULL, day, NULL, incoming FROM met GROUP BY ALL HAVING bool_and(closes)
    )
), at_last AS (
    SELECT data_key, person_id, valid_from, valid_to, unnest(content)
    FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY data_key, person_id, valid_from))
), added AS (
    SELECT * EXCLUDE (person_id) FROM at_last WHERE person_id IS NULL
    UNION ALL BY NAME
    SELECT DISTINCT feed_id, data_hash, full_name, title, organization_id, load_time, load_time::DATE AS valid_from
    FROM person_feed WHERE data_key IS NULL AND load_time IS NOT NULL
), inserted AS (
    SELECT * EXCLUDE (lane),
           (SELECT coalesce(max(person_id), 0) FROM dim_person) + lane + 1 + 65536 * (row_number() OVER (
               PARTITION BY lane ORDER BY data_key NULLS FIRST, feed_id) - 1) AS person_id
    FROM (SELECT *, ('0x' || md5(concat_ws('|', data_key, feed_id))[:4])::INT AS lane FROM added)
)
SELECT person_id, data_key, data_hash, full_name, title, organization_id, load_time, valid_from, valid_to
FROM (FROM at_last WHERE person_id IS NOT NULL UNION ALL BY NAME FROM inserted)
