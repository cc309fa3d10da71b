-- Mentioned persons that the dimension lacks.
WITH mentions AS (
    SELECT unnest([person_id, contact_id]) AS id, load_time, true AS stored FROM fact_contact
    UNION ALL SELECT unnest([person_id, contact_id]), load_time, false FROM (SELECT DISTINCT * FROM contact_feed)
)
SELECT id AS person_id, count(*) FILTER (stored) AS fact_mentions, count(*) FILTER (NOT stored) AS feed_mentions,
       min(load_time) AS first_seen, coalesce(first_seen::DATE, DATE '2022-07-12') AS valid_from
FROM mentions WHERE id IS NOT NULL AND id NOT IN (SELECT person_id FROM dim_person) GROUP BY id
