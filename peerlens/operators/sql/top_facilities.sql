-- uses: mart_facility_analytics
-- Ten facilities with the most tenant networks.
SELECT facility_name, facility_country, city, networks_present, organizations_present, total_bandwidth_mbps,
       facility_size_tier, bandwidth_tier
FROM mart_facility_analytics ORDER BY networks_present DESC, facility_id LIMIT 10
