-- Each distinct delivery with its persons and its route.
SELECT DISTINCT feed_id,
       CASE WHEN f.person_id IS NULL OR f.contact_id IS NULL THEN 'rejected'
            WHEN p.person_id IS NULL OR c.person_id IS NULL THEN 'parked' ELSE 'ready' END AS route,
       p.data_key AS person_key, p.organization_id AS person_organization_id,
       c.data_key AS contact_key, c.organization_id AS contact_organization_id,
       p.organization_id = c.organization_id AS same_organization
FROM contact_feed f
LEFT JOIN dim_person p ON p.person_id = f.person_id LEFT JOIN dim_person c ON c.person_id = f.contact_id
