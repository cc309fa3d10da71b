-- Open facts that name a closed version of a person who has an open one.
WITH successors AS (
    SELECT closed.person_id AS outdated, current_id
    FROM (FROM dim_person WHERE valid_to IS NOT NULL) closed
    JOIN (SELECT data_key, max(person_id) AS current_id FROM dim_person WHERE valid_to IS NULL GROUP BY ALL)
        USING (data_key)
)
SELECT person_contact_id, person_id AS old_person_id, coalesce(p.current_id, person_id) AS new_person_id,
       contact_id AS old_contact_id, coalesce(c.current_id, contact_id) AS new_contact_id
FROM fact_contact LEFT JOIN successors p ON p.outdated = person_id LEFT JOIN successors c ON c.outdated = contact_id
WHERE valid_to IS NULL AND coalesce(p.current_id, c.current_id) IS NOT NULL
