-- uses: mart_facility_analytics
-- Facilities and summed tenants and owners per size tier.
SELECT facility_size_tier, count(*) AS facility_count, CAST(sum(networks_present) AS BIGINT) AS total_networks,
       CAST(sum(organizations_present) AS BIGINT) AS total_organizations
FROM mart_facility_analytics GROUP BY facility_size_tier ORDER BY facility_count DESC, facility_size_tier
