-- Both versions of each fact, found with a plain range join.
WITH asked AS (
    SELECT DISTINCT unnest([person_id, contact_id]) AS id, business_run_date AS day FROM fact_contact
), found AS (
    SELECT id, day, v.person_id, v.title, v.organization_id
    FROM asked JOIN dim_person named ON named.person_id = id
    JOIN dim_person v ON v.data_key = named.data_key AND day BETWEEN v.valid_from AND coalesce(v.valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY v.valid_from DESC, v.person_id DESC) = 1
)
SELECT person_contact_id, business_run_date,
       p.person_id AS person_version_id, p.title AS person_title, p.organization_id AS person_organization_id,
       c.person_id AS contact_version_id, c.title AS contact_title, c.organization_id AS contact_organization_id
FROM fact_contact f
LEFT JOIN found p ON p.id = f.person_id AND p.day = business_run_date
LEFT JOIN found c ON c.id = f.contact_id AND c.day = business_run_date
