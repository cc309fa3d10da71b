-- Distinct deliveries, totalled per person and business day.
SELECT person_id, business_run_date, count(*) AS deliveries, count(DISTINCT contact_id) AS contacts,
       count(DISTINCT contact_id) FILTER (internal_contact) AS internal_contacts,
       avg(relationship_score) FILTER (relationship_score BETWEEN 0 AND 1) AS mean_score,
       max(last_activity_time) AS last_activity_time, max(load_time) AS load_time
FROM (SELECT DISTINCT * FROM contact_feed)
WHERE person_id IS NOT NULL AND business_run_date IS NOT NULL
GROUP BY ALL
