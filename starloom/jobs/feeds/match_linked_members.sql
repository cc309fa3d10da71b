-- CRM rows beside the open persons in their lists.
WITH links AS (
    SELECT feed_id, position,
           translate(trim(link, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS data_key
    FROM (SELECT feed_id, unnest(linked_refs) AS link, generate_subscripts(linked_refs, 1) - 1 AS position
          FROM crm_feed)
)
SELECT feed_id, person_id, data_key, full_name, min(position)::INT AS first_position
FROM links JOIN dim_person USING (data_key) WHERE data_key != '' AND valid_to IS NULL GROUP BY ALL
