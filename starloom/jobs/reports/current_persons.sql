-- Each key's newest open row, if viewable, with names.
WITH platforms AS (
    SELECT platform_id, min(platform_name) AS platform_name, min(platform_type) AS platform_type
    FROM ref_platform GROUP BY ALL
), organizations AS (
    SELECT organization_id, min(organization_name) AS organization_name FROM ref_organization GROUP BY ALL
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY data_key) AS open_rows FROM dim_person
    WHERE valid_to IS NULL AND data_key IS NOT NULL QUALIFY person_id = max(person_id) OVER (PARTITION BY data_key)
)
SELECT data_key, person_id, full_name, title, score, valid_from, platform_name, platform_type, organization_name,
       open_rows
FROM newest LEFT JOIN platforms USING (platform_id) LEFT JOIN organizations USING (organization_id) WHERE viewable
