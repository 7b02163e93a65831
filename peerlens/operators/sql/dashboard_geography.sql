-- uses: mart_geographic_analytics
-- Market dashboard, most networks first.
SELECT country, region, total_networks, total_organizations, total_ixs, total_facilities,
       total_peering_connections, total_bandwidth_mbps, market_size_tier, bandwidth_tier,
       avg_networks_per_ix, avg_connections_per_network
FROM mart_geographic_analytics ORDER BY total_networks DESC, country, region
