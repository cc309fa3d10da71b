-- The sizes of the tables of a new mart.
SELECT unnest(['ctrl_target', 'ctrl_source', 'ctrl_log', 'dim_person', 'fact_contact']) AS table_name,
       0::BIGINT AS row_count
UNION ALL SELECT 'dim_date', 365
UNION ALL SELECT 'dim_platform', count(*) FROM ref_platform
UNION ALL SELECT 'dim_organization', count(*) FROM ref_organization
