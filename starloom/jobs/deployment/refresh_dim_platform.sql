-- Every row of the platform list.
SELECT platform_id, platform_name, platform_type FROM ref_platform
