-- Digests of the flagged fields. The groups are formed from the fields themselves.
SELECT feed_id,
       sha256(array_to_string(list_transform(
               [full_name, first_name, last_name, platform_id::VARCHAR],
               lambda text: coalesce(strlen(text) || ':' || text, '-')), '')) AS derived_key,
       sha256(array_to_string(list_transform(
               [full_name, first_name, last_name, title, platform_id::VARCHAR],
               lambda text: coalesce(strlen(text) || ':' || text, '-')), '')) AS derived_hash,
       min(feed_id) OVER (PARTITION BY full_name, first_name, last_name, platform_id) AS key_group,
       min(feed_id) OVER (PARTITION BY full_name, first_name, last_name, platform_id, title) AS hash_group
FROM (SELECT DISTINCT * FROM person_feed)
