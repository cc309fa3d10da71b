-- The violations, one rule after the other.
WITH persons(rule, row_id) AS (
    SELECT 'null_key', person_id FROM dim_person WHERE data_key IS NULL
    UNION ALL SELECT 'unknown_platform', person_id FROM dim_person ANTI JOIN ref_platform USING (platform_id)
              WHERE platform_id IS NOT NULL
    UNION ALL SELECT 'unknown_organization', person_id
              FROM dim_person ANTI JOIN ref_organization USING (organization_id) WHERE organization_id IS NOT NULL
), facts(rule, row_id) AS (
    SELECT 'null_key', person_contact_id FROM fact_contact WHERE data_key IS NULL
    UNION ALL SELECT 'null_person', person_contact_id FROM fact_contact WHERE person_id IS NULL OR contact_id IS NULL
    UNION ALL SELECT 'unknown_person', person_contact_id FROM fact_contact ANTI JOIN dim_person USING (person_id)
              WHERE person_id IS NOT NULL
    UNION ALL SELECT 'unknown_contact', person_contact_id
              FROM fact_contact ANTI JOIN dim_person d ON d.person_id = contact_id WHERE contact_id IS NOT NULL
    UNION ALL SELECT 'unknown_platform', person_contact_id FROM fact_contact ANTI JOIN ref_platform USING (platform_id)
              WHERE platform_id IS NOT NULL
    UNION ALL SELECT 'unknown_date', person_contact_id FROM fact_contact WHERE year(business_run_date) != 2022
), listed(table_name, id) AS (
    SELECT 'ref_platform', platform_id FROM ref_platform
    UNION ALL SELECT 'ref_organization', organization_id FROM ref_organization
)
SELECT 'dim_person' AS table_name, *, 1::BIGINT AS bad_rows FROM persons
UNION ALL SELECT 'fact_contact', *, 1 FROM facts
UNION ALL SELECT table_name, if(id IS NULL, 'null_id', 'repeated_id'), id, count(*)
          FROM listed GROUP BY table_name, id HAVING id IS NULL OR count(*) > 1
