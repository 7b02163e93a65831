-- uses: mart_facility_analytics
-- Facility dashboard: occupied facilities, most networks first.
SELECT facility_name, facility_country, city, networks_present, organizations_present, peering_connections,
       total_bandwidth_mbps, facility_size_tier, bandwidth_tier, avg_networks_per_org, avg_connections_per_network
FROM mart_facility_analytics WHERE networks_present > 0 ORDER BY networks_present DESC, facility_id
