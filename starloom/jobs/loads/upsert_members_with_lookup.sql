-- Each member's looked-up ids and what is written for them.
WITH members AS (
    SELECT *, translate(trim(member_ref, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS data_key
    FROM crm_feed WHERE trim(member_ref, ' ') != ''
    QUALIFY row_number() OVER (PARTITION BY data_key ORDER BY changed_at DESC NULLS LAST, feed_id DESC) = 1
), resolved AS (
    SELECT data_key, feed_id,
           (SELECT min(platform_id) FROM ref_platform p WHERE p.platform_name = m.platform_name) AS platform_id,
           (SELECT min(organization_id) FROM ref_organization WHERE organization_name = m.employer_name)
               AS organization_id,
           (SELECT count(*) FROM dim_person d WHERE d.data_key = m.data_key AND valid_to IS NULL) AS open_rows
    FROM members m
)
SELECT data_key, feed_id, platform_id, organization_id,
       CASE WHEN platform_id IS NULL THEN 'unknown_platform' WHEN organization_id IS NULL THEN 'unknown_employer'
            WHEN open_rows > 0 THEN 'update' ELSE 'insert' END AS outcome,
       CASE outcome WHEN 'update' THEN open_rows WHEN 'insert' THEN 1 ELSE 0 END AS rows_written
FROM resolved
