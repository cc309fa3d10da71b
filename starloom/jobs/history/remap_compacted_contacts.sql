-- The facts that name a version which a later one of the same run replaces.
WITH marked AS (
    SELECT *, (data_key IS NOT NULL AND lag(valid_from) OVER chain IS NOT NULL AND lag(data_hash) OVER chain = data_hash
               AND lag(valid_to) OVER chain = valid_from - 1) IS NOT TRUE AS starts
    FROM dim_person WINDOW chain AS (PARTITION BY data_key ORDER BY valid_from, person_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY data_key ORDER BY valid_from, person_id) AS run_no FROM marked
), survivors AS (
    SELECT person_id AS id,
           first_value(person_id) OVER (PARTITION BY data_key, run_no ORDER BY valid_from DESC, person_id DESC) AS kept
    FROM numbered
)
SELECT person_contact_id, person_id AS old_person_id, coalesce(p.kept, person_id) AS new_person_id,
       contact_id AS old_contact_id, coalesce(c.kept, contact_id) AS new_contact_id
FROM fact_contact LEFT JOIN survivors p ON p.id = person_id LEFT JOIN survivors c ON c.id = contact_id
WHERE p.kept != person_id OR c.kept != contact_id
