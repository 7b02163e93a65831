-- uses: mart_network_peering_summary
-- Network dashboard: networks with live connections, most connections first.
SELECT network_name, org_name, network_country, total_peering_connections, total_ixs_connected,
       total_bandwidth_mbps, peering_tier, bandwidth_tier, ix_presence_tier, route_server_connections,
       dual_stack_connections
FROM mart_network_peering_summary WHERE total_peering_connections > 0
ORDER BY total_peering_connections DESC, network_id
