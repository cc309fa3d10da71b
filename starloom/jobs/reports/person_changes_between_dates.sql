-- Keys whose versions on the old day (o) and the new day (n) differ.
WITH o AS (
    FROM dim_person
    WHERE data_key IS NOT NULL AND DATE '2022-03-31' BETWEEN valid_from AND coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY valid_from DESC, person_id DESC) = 1
), n AS (
    FROM dim_person
    WHERE data_key IS NOT NULL AND DATE '2022-06-30' BETWEEN valid_from AND coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY valid_from DESC, person_id DESC) = 1
)
SELECT data_key,
       CASE WHEN o.person_id IS NULL THEN 'joined' WHEN n.person_id IS NULL THEN 'left'
            WHEN o.organization_id IS DISTINCT FROM n.organization_id THEN 'moved'
            WHEN o.title IS DISTINCT FROM n.title THEN 'retitled' END AS change_kind,
       o.person_id AS old_person_id, n.person_id AS new_person_id, o.title AS old_title, n.title AS new_title,
       o.organization_id AS old_organization_id, n.organization_id AS new_organization_id
FROM o FULL JOIN n USING (data_key) WHERE change_kind IS NOT NULL
