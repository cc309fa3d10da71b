-- Open, viewable facts of 2022 by month, platform type and organization.
WITH platforms AS (
    SELECT platform_id, min(platform_name) AS platform_name, min(platform_type) AS platform_type
    FROM ref_platform GROUP BY ALL
), organizations AS (
    SELECT organization_id, min(organization_name) AS organization_name FROM ref_organization GROUP BY ALL
)
SELECT month(business_run_date)::INT AS month, platform_type, organization_id, organization_name, count(*) AS contacts,
       count(*) FILTER (internal_contact) AS internal_contacts, count(DISTINCT person_id) AS persons,
       avg(relationship_score) FILTER (relationship_score BETWEEN 0 AND 1) AS mean_score
FROM fact_contact LEFT JOIN (SELECT person_id, organization_id FROM dim_person) USING (person_id)
LEFT JOIN platforms USING (platform_id) LEFT JOIN organizations USING (organization_id)
WHERE valid_to IS NULL AND viewable_contact AND year(business_run_date) = 2022 GROUP BY ALL
