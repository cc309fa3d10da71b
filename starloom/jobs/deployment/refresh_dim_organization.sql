-- Every row of the organization list.
SELECT organization_id, organization_name, short_name FROM ref_organization
