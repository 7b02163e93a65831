-- uses: mart_ix_traffic_summary
-- Exchange dashboard, most connections first.
SELECT ix_name, ix_country, ix_region, city, connected_networks, total_connections, total_bandwidth_mbps,
       avg_connection_speed_mbps, ix_size_tier, bandwidth_tier, network_diversity_tier,
       avg_connections_per_network, route_server_connections, dual_stack_connections
FROM mart_ix_traffic_summary ORDER BY total_connections DESC, ix_id
