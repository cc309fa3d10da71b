-- An empty dimension after its first load. The latest rows are picked by the key fields themselves.
WITH batch AS (
    SELECT * REPLACE (
        sha256(array_to_string(list_transform(
            [full_name, first_name, last_name, platform_id::VARCHAR],
            lambda text: coalesce(strlen(text) || ':' || text, '-')), '')) AS data_key,
        sha256(array_to_string(list_transform(
            [full_name, first_name, last_name, title, platform_id::VARCHAR],
            lambda text: coalesce(strlen(text) || ':' || text, '-')), '')) AS data_hash)
    FROM person_feed
    QUALIFY row_number() OVER (PARTITION BY full_name, first_name, last_name, platform_id
                               ORDER BY load_time DESC NULLS LAST, feed_id DESC) = 1
)
SELECT lane + 1 + 65536 * (row_number() OVER (PARTITION BY lane ORDER BY data_key) - 1) AS person_id,
       full_name, first_name, last_name, title, photo_url, true AS viewable, score, platform_id, organization_id,
       data_key, data_hash, load_time, TIMESTAMP '2022-07-12 06:00:00' AS created_at, load_time AS updated_at,
       DATE '2022-07-12' AS valid_from, NULL::DATE AS valid_to
FROM (SELECT *, ('0x' || md5(concat_ws('|', data_key, feed_id))[:4])::INT AS lane FROM batch)
