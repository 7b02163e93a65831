-- uses: mart_network_peering_summary
-- Six-column network overview.
SELECT network_name, org_name, total_peering_connections, peering_tier, total_bandwidth_mbps, bandwidth_tier
FROM mart_network_peering_summary WHERE total_peering_connections > 0 ORDER BY total_peering_connections DESC, network_id
